"""Convert sales to USD using point-in-time exchange rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.facts.flat import get_flat_sales, get_sale_movements
from tillbook.facts.ledger import get_document_lines
from tillbook.facts.orders import invoiced_order_lines
from tillbook.facts.pos import (
    get_dated_lines,
    get_invoiced_orders,
    get_pos_lines,
    get_pos_orders,
)
from tillbook.functions.columns import map_lookup
from tillbook.functions.dates import business_date, month_of
from tillbook.functions.numbers import percent
from tillbook.operators.currency import (
    to_usd_at_feed_rate,
    to_usd_at_table_rate,
    join_rate_as_of,
    join_rate_with_fallback,
)
from tillbook.operators.frames import union_by_name, sum_by, sums, cast_to_schema
from tillbook.operators.periods import compare_with_prior_year
from tillbook.rules import (
    CURRENCIES,
    USD_CURRENCY_ID,
    FIXED_RATES,
    INVOICED,
    RATE_ACCOUNT,
)
from tillbook.sources.rates import get_feed_rates, get_table_rates
from tillbook.sources.tables import Sources


def group_sales_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidate the nine countries' monthly sales in USD, converting each day at its own rate.

    Each day uses the country's fixed rate, or otherwise the latest valid feed rate as of that day. Days before
    the first available rate are excluded from ``sales_usd`` and counted in ``unrated_days``.
    """
    sources = Sources(spark, source_dir)
    day_keys = ["country", "business_date"]
    receipts = sum_by(get_dated_lines(sources), ["order_id", *day_keys], ["sales"])
    sales_dfs = (
        receipts.join(get_pos_orders(sources, [INVOICED]), "order_id"),
        get_document_lines(sources["ledger_document"]).where(
            "business_date IS NOT NULL"
        ),
        get_flat_sales(sources),
    )
    daily_sales = sum_by(
        union_by_name(df.selectExpr(*day_keys, "sales") for df in sales_dfs),
        day_keys,
        ["sales"],
    )
    floating_currencies = [
        currency
        for country, currency in CURRENCIES.items()
        if country not in FIXED_RATES
    ]
    sales_with_rates = join_rate_as_of(
        daily_sales.withColumn("currency", map_lookup("country", CURRENCIES)),
        get_feed_rates(sources, floating_currencies),
        "currency",
        "business_date",
    )
    monthly_sales = (
        sales_with_rates.withColumn(
            "sales_usd",
            to_usd_at_feed_rate(
                "sales", F.coalesce(map_lookup("country", FIXED_RATES), "rate")
            ),
        )
        .groupBy("country", month_of("business_date").alias("month"))
        .agg(
            *sums("sales", "sales_usd"),
            F.expr("count_if(sales_usd IS NULL) AS unrated_days"),
        )
        .fillna(0)
        .withColumn("group_usd", F.sum("sales_usd").over(Window.partitionBy("month")))
    )
    return cast_to_schema(
        monthly_sales.withColumn("share", percent("sales_usd", "group_usd")),
        """country string, month date, sales decimal(18,2), sales_usd decimal(18,2), unrated_days bigint,
        share decimal(18,2)""",
    )


def sales_at_table_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each Guatemalan user's daily POS sales to USD at the table rate as of the next morning."""
    sources = Sources(spark, source_dir)
    receipts = sum_by(
        get_pos_lines(sources).where("country = 'GT'"),
        ["order_id", "user_id"],
        ["sales"],
    )
    daily_sales = sum_by(
        receipts.join(get_invoiced_orders(sources), "order_id"),
        ["business_date", "user_id"],
        ["sales"],
    )
    sales_with_rates = _with_table_rate(
        daily_sales.withColumn("run_date", F.date_add("business_date", 1)), sources
    )
    return cast_to_schema(
        sales_with_rates.withColumn("sales_usd", to_usd_at_table_rate("sales")),
        """business_date date, user_id bigint, sales decimal(18,2), rate_date date, rate decimal(18,4),
        sales_usd decimal(18,2)""",
    )


def user_rate_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each user's invoiced order lines to USD at a user-specific rate, falling back to the global rate.

    A user-specific rate exists for the run dates on which the user posted to the rate account. It equals the
    global table rate, with nulls replaced by 0.
    """
    sources = Sources(spark, source_dir)
    run_date = F.date_add(business_date("event_ts"), 1).alias("run_date")
    lines = invoiced_order_lines(sources).where("event_ts IS NOT NULL")
    user_posting_dates = (
        sources["journal_entry"]
        .where(
            (F.col("country") == "GT")
            & F.array_contains("entry_lines.account", RATE_ACCOUNT)
        )
        .selectExpr("date(ref_date) AS run_date", "create_uid AS user_id")
        .distinct()
    )
    user_rates = (
        _with_table_rate(user_posting_dates, sources)
        .where("rate_date IS NOT NULL")
        .fillna(0, "rate")
    )
    daily_user_sales = _with_table_rate(
        sum_by(lines, [run_date, "user_id"], ["sales"]), sources
    )
    sales_with_rates = join_rate_with_fallback(
        daily_user_sales, user_rates, ["run_date", "user_id"]
    ).withColumn("rate_kind", F.expr("if(has_own_rate, 'user', 'global')"))
    return cast_to_schema(
        sales_with_rates.withColumn("sales_usd", to_usd_at_table_rate("sales")),
        """run_date date, user_id bigint, sales decimal(18,2), rate_kind string, rate decimal(18,4),
        sales_usd decimal(18,2)""",
    )


def _with_table_rate(df: DataFrame, sources: Sources) -> DataFrame:
    df_with_currency = df.withColumn("currency_id", F.lit(USD_CURRENCY_ID))
    return join_rate_as_of(
        df_with_currency, get_table_rates(sources), "currency_id", "run_date"
    )


def rate_source_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare monthly USD sales at Bolivia's fixed rate and Guatemala's table rate with those at the feed rate.

    Each day's invoiced POS sales are converted with both rates as of the next morning. Only days that have
    both rates are compared; the others are counted in ``unrated_days``.
    """
    sources = Sources(spark, source_dir)
    currencies = {country: CURRENCIES[country] for country in ("BO", "GT")}
    lines = get_pos_lines(sources).where(F.col("country").isin(*currencies))
    receipts = sum_by(lines, ["order_id", "country"], ["sales"]).join(
        get_invoiced_orders(sources), "order_id"
    )
    daily_sales = sum_by(
        receipts,
        ["country", "month", F.date_add("business_date", 1).alias("run_date")],
        ["sales"],
    )
    reported_usd = F.when(
        F.col("country") == "GT", to_usd_at_table_rate("sales")
    ).otherwise(to_usd_at_feed_rate("sales", F.lit(FIXED_RATES["BO"])))
    reported_sales = _with_table_rate(daily_sales, sources).select(
        *daily_sales.columns,
        reported_usd.alias("reported_usd"),
        map_lookup("country", currencies).alias("currency"),
    )
    monthly_sales = (
        join_rate_as_of(
            reported_sales,
            get_feed_rates(sources, list(currencies.values())),
            "currency",
            "run_date",
        )
        .withColumn("feed_usd", to_usd_at_feed_rate("sales"))
        .withColumn(
            "rated", F.expr("reported_usd IS NOT NULL AND feed_usd IS NOT NULL")
        )
        .groupBy("country", "month")
        .agg(
            F.expr("count_if(NOT rated) AS unrated_days"),
            *(
                F.expr(f"sum(if(rated, {name}, 0)) AS {name}")
                for name in ("sales", "reported_usd", "feed_usd")
            ),
        )
    )
    return cast_to_schema(
        monthly_sales.withColumn(
            "gap_percent", percent(F.expr("reported_usd - feed_usd"), "feed_usd")
        ),
        """country string, month date, unrated_days bigint, sales decimal(18,2), reported_usd decimal(18,2),
        feed_usd decimal(18,2), gap_percent decimal(18,2)""",
    )


def constant_currency_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare Venezuela's year-over-year growth in constant currency, as reported, with growth at each year's rate.

    Each month uses the latest valid rate as of month end. ``rate_effect`` is the change in prior-year USD
    sales when they are restated at the current year's rate.
    """
    sources = Sources(spark, source_dir)
    currency = CURRENCIES["VE"]
    lines = get_sale_movements(sources).where(
        "store_key IS NOT NULL AND business_date IS NOT NULL"
    )
    monthly_sales = sum_by(
        lines,
        [F.expr("store_key AS location"), month_of("business_date").alias("month")],
        ["sales"],
    ).withColumn("currency", F.lit(currency))
    sales_with_rates = join_rate_as_of(
        monthly_sales,
        get_feed_rates(sources, [currency]),
        "currency",
        F.last_day("month"),
    )
    yoy_growth = (
        compare_with_prior_year(sales_with_rates, ["location"], ["sales", "rate"])
        .where("sales IS NOT NULL AND sales_ly IS NOT NULL")
        .withColumns(
            {
                "sales_usd": to_usd_at_feed_rate("sales"),
                "sales_usd_ly": to_usd_at_feed_rate("sales_ly", "rate_ly"),
                "constant_usd_ly": to_usd_at_feed_rate("sales_ly"),
            }
        )
        .withColumns(
            {
                "usd_growth": percent(
                    F.expr("sales_usd - sales_usd_ly"), "sales_usd_ly"
                ),
                "constant_growth": percent(
                    F.expr("sales_usd - constant_usd_ly"), "constant_usd_ly"
                ),
                "rate_effect": F.expr("constant_usd_ly - sales_usd_ly"),
            }
        )
    )
    return cast_to_schema(
        yoy_growth,
        """location string, month date, sales decimal(18,2), sales_ly decimal(18,2), sales_usd decimal(18,2),
        sales_usd_ly decimal(18,2), constant_usd_ly decimal(18,2), usd_growth decimal(18,2),
        constant_growth decimal(18,2), rate_effect decimal(18,2)""",
    )
