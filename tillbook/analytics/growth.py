"""Year-over-year growth analyses for POS stores, as alternatives to the comparison used in the reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.facts.pos import STORE_KEYS, store_days, aggregate_store_months
from tillbook.functions.columns import first_match
from tillbook.functions.measures import growth_pct
from tillbook.functions.numbers import percent
from tillbook.operators.frames import sums, cast_to_schema
from tillbook.operators.periods import compare_with_prior_year
from tillbook.sources.tables import Sources


def like_for_like_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down each country's monthly growth by ``comparable``, ``new`` and ``closed`` stores.

    ``contribution`` is the group's contribution to the country's growth, in percentage points.
    """
    status = first_match(
        {"new": F.isnull("sales_ly"), "closed": F.isnull("sales")},
        otherwise="comparable",
    )
    growth_by_status = (
        _get_comparable_months(Sources(spark, source_dir))
        .groupBy("country", "month", "country_sales_ly", status.alias("status"))
        .agg(F.expr("count(*) AS stores"), *sums("sales", "sales_ly"))
        .fillna(0)
        .withColumns(
            {
                "growth": growth_pct("sales", "sales_ly"),
                "contribution": percent(F.expr("sales - sales_ly"), "country_sales_ly"),
            }
        )
    )
    return cast_to_schema(
        growth_by_status,
        """country string, month date, status string, stores bigint, sales decimal(18,2),
        sales_ly decimal(18,2), growth decimal(18,2), contribution decimal(18,2)""",
    )


def growth_policy_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each store's monthly growth under the three policies for stores with no current sales."""
    policies = {
        "growth_standard": "standard",
        "growth_closed_zero": "closed_is_zero",
        "growth_closed_hundred": "closed_is_hundred",
    }
    store_growth = _get_comparable_months(Sources(spark, source_dir)).withColumns(
        {
            name: growth_pct("sales", "sales_ly", policy)
            for name, policy in policies.items()
        }
        | {"active": F.isnotnull("sales")}
    )
    return cast_to_schema(
        store_growth.fillna(0),
        """country string, store string, month date, sales decimal(18,2), sales_ly decimal(18,2),
        growth_standard decimal(18,2), growth_closed_zero decimal(18,2),
        growth_closed_hundred decimal(18,2), active boolean""",
    )


def _get_comparable_months(sources: Sources) -> DataFrame:
    """Return current and prior-year monthly store sales, for months where the country has data in both years."""
    country_window = Window.partitionBy("country", "month")
    return (
        compare_with_prior_year(aggregate_store_months(sources), STORE_KEYS, ["sales"])
        .withColumns(
            {
                f"country_{name}": F.sum(name).over(country_window)
                for name in ("sales", "sales_ly")
            }
        )
        .where("country_sales IS NOT NULL AND country_sales_ly IS NOT NULL")
    )


def weekday_aligned_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare daily store sales with both the same weekday 52 weeks earlier and the same date a year earlier."""

    def lag_sales(order_col: str, offset: int) -> Column:
        lag_window = (
            Window.partitionBy(*STORE_KEYS)
            .orderBy(order_col)
            .rangeBetween(-offset, -offset)
        )
        return F.coalesce(F.sum("sales").over(lag_window), F.lit(0))

    # In yyyymmdd form, one year is an offset of 10000. February 29 uses 10001 to map to February 28.
    is_leap_day = F.expr("yyyymmdd % 10000 = 229")
    same_date_sales = F.when(is_leap_day, lag_sales("yyyymmdd", 10001)).otherwise(
        lag_sales("yyyymmdd", 10000)
    )
    daily_growth = (
        store_days(Sources(spark, source_dir))
        .selectExpr(
            "*",
            "unix_date(business_date) AS day_no",
            "year(business_date) * 10000 + month(business_date) * 100 + day(business_date) AS yyyymmdd",
        )
        .withColumns(
            {
                "sales_same_date": same_date_sales,
                "sales_same_weekday": lag_sales("day_no", 364),
            }
        )
        .withColumns(
            {
                f"growth_{basis}": growth_pct("sales", f"sales_{basis}")
                for basis in ("same_date", "same_weekday")
            }
        )
    )
    return cast_to_schema(
        daily_growth,
        """country string, store string, business_date date, sales decimal(18,2),
        sales_same_date decimal(18,2), sales_same_weekday decimal(18,2), growth_same_date decimal(18,2),
        growth_same_weekday decimal(18,2)""",
    )
