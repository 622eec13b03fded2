"""Price-volume-mix analysis of the year-over-year change in monthly store sales."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.facts.pos import STORE_KEYS, is_reported_state
from tillbook.facts.tables import build_enriched_pos_lines
from tillbook.functions.columns import first_match
from tillbook.functions.dates import month_of
from tillbook.functions.numbers import safe_divide
from tillbook.operators.frames import MEASURES, sum_by, cast_to_schema
from tillbook.operators.periods import compare_with_prior_year
from tillbook.operators.skew import salted_sum
from tillbook.sources.schemas import LINE_PRODUCT_FK
from tillbook.sources.tables import Sources

_MONEY, _UNITS = "decimal(18,2)", "decimal(18,4)"
_EFFECTS = ("price", "volume", "mix", "new", "lost", "other")


def price_volume_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each POS store's year-over-year change in monthly sales into six additive effects.

    A product is comparable if it has positive merchandise units in both months. Its ``price_effect`` is current sales
    minus current units valued at the prior-year average price. ``volume_effect`` is prior-year comparable sales times
    the growth in comparable units. ``mix_effect`` is the residual: the shift between higher- and lower-priced
    products. Products with units in only one month are ``new`` or ``lost``. Coupons, net refunds and lines without a
    product are ``other``. Months are compared only if the country has sales lines in both.
    """
    sources = Sources(spark, source_dir).sized_for("pos_order_line", "pos_order")
    lines = build_enriched_pos_lines(sources)
    lines = lines.where(
        is_reported_state() & F.expr("store IS NOT NULL AND business_date IS NOT NULL")
    )
    lines = lines.withColumns(
        {"month": month_of("business_date"), "units": F.col("merchandise_units")}
    )
    keys = ["product_id", *STORE_KEYS]
    monthly = salted_sum(
        lines,
        [*keys, "month"],
        keys,
        sources.hot_keys(LINE_PRODUCT_FK),
        "row_index",
        sources.tasks,
    )
    bridge = compute_sales_bridge(
        compare_with_prior_year(monthly, keys, MEASURES), [*STORE_KEYS, "month"]
    )

    country_window = Window.partitionBy("country", "month")
    has_both_years = (
        F.least(
            *(
                F.sum(name).over(country_window)
                for name in ("line_count", "line_count_ly")
            )
        )
        > 0
    )
    amount_cols = ["sales", "sales_ly", *(f"{name}_effect" for name in _EFFECTS)]
    return cast_to_schema(
        bridge.withColumn("is_compared", has_both_years).where("is_compared"),
        "country string, month date, store string, "
        + ", ".join(f"{name} {_MONEY}" for name in amount_cols),
    )


def compute_sales_bridge(products: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the effects per key from per-product current and prior-year (``_ly``) measures, treating nulls as 0."""
    measure_types = {"sales": _MONEY, "units": _UNITS, "line_count": "bigint"}
    col_types = {
        f"{name}{suffix}": dtype
        for name, dtype in measure_types.items()
        for suffix in ("", "_ly")
    }
    has_units = F.col("units") > 0
    has_units_ly = F.col("units_ly") > 0
    products = products.withColumns(
        {name: F.zeroifnull(name).cast(dtype) for name, dtype in col_types.items()}
    )
    kinds = {
        "other": F.isnull("product_id"),
        "both": has_units & has_units_ly,
        "new": has_units,
        "lost": has_units_ly,
    }
    products = products.withColumn("kind", first_match(kinds, otherwise="other"))

    def value_if_kind(kind: str, value_expr: str) -> Column:
        return F.expr(f"if(kind = '{kind}', {value_expr}, 0)")

    bridge_cols = {
        f"{kind}_effect": value_if_kind(kind, "sales - sales_ly")
        for kind in ("new", "lost", "other")
    }
    bridge_cols |= {
        f"same_{name}": value_if_kind("both", name)
        for name in ("units", "units_ly", "sales_ly")
    }
    price_effect = safe_divide(
        F.expr("sales * units_ly - units * sales_ly"), "units_ly"
    ).cast(_MONEY)
    bridge_cols["price_effect"] = F.when(
        F.col("kind") == "both", price_effect
    ).otherwise(0)
    totals = sum_by(products.withColumns(bridge_cols), keys, [*col_types, *bridge_cols])

    volume_numerator = F.expr(
        f"CAST(same_units - same_units_ly AS {_UNITS}) * CAST(same_sales_ly AS {_MONEY})"
    )
    non_mix_effects = " + ".join(f"{name}_effect" for name in _EFFECTS if name != "mix")
    return totals.withColumn(
        "volume_effect", F.zeroifnull(safe_divide(volume_numerator, "same_units_ly"))
    ).withColumn("mix_effect", F.expr(f"sales - sales_ly - ({non_mix_effects})"))
