"""POS store performance: rollups, rankings, running totals, activity gaps and outliers.

The windows here run over daily or monthly aggregates, whose size depends on the date range, not on sales volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.facts.pos import (
    STORE_KEYS,
    get_dated_lines,
    join_products,
    join_stores,
    get_pos_lines,
    get_pos_orders,
    get_product_categories,
    count_daily_store_orders,
    store_days,
    aggregate_store_months,
)
from tillbook.functions.dates import month_of
from tillbook.functions.measures import average_ticket
from tillbook.functions.numbers import percent
from tillbook.operators.components import connected_components
from tillbook.operators.frames import sum_by, sums, cast_to_schema
from tillbook.rules import CHANNEL, INVOICED
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint


def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sales, units, orders and average ticket at category, store, month and country ``grain``.

    Each order is flagged on its first row of each month and on its first row overall. The flags are additive,
    so all four grains come from one aggregate instead of four distinct counts over the lines.
    """
    sources = Sources(spark, source_dir)
    measures = ["sales", "units"]
    order_flags = {
        "in_category": "1",
        "in_month": "int(previous_month IS DISTINCT FROM month)",
        "in_country": "int(previous_month IS NULL)",
    }
    lines = join_products(
        get_dated_lines(sources, indexed=True),
        get_product_categories(sources),
        sources,
        "left",
    )
    order_subtotals = (
        sum_by(lines, ["order_id", "country", "month", "category"], measures)
        .join(join_stores(get_pos_orders(sources), sources), "order_id")
        .withColumn(
            "previous_month",
            F.lag("month").over(
                Window.partitionBy("order_id", "country").orderBy("month")
            ),
        )
        .withColumns(
            {name: F.expr(flag_expr) for name, flag_expr in order_flags.items()}
        )
    )
    dimensions = ["country", "month", "store", "category"]
    grain_expr = """CASE WHEN grouping(month) = 1 THEN 'country' WHEN grouping(store) = 1 THEN 'month'
        WHEN grouping(category) = 1 THEN 'store' ELSE 'category' END AS grain"""
    order_count_expr = "CASE grain WHEN 'category' THEN in_category WHEN 'country' THEN in_country ELSE in_month END"
    rollup = (
        sum_by(order_subtotals, dimensions, [*measures, *order_flags])
        .groupingSets([dimensions[:depth] for depth in range(1, 5)], *dimensions)
        .agg(F.expr(grain_expr), *sums(*measures, *order_flags))
        .withColumn("orders", F.expr(order_count_expr))
    )
    return cast_to_schema(
        rollup.withColumn("ticket", average_ticket("sales", "orders", places=2)),
        """grain string, country string, month date, store string, category string, sales decimal(18,2),
        units decimal(18,4), orders bigint, ticket decimal(18,2)""",
    )


def store_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank each country's stores by monthly sales, with their sales share and month-over-month rank change."""
    country_window = Window.partitionBy("country", "month")
    store_window = Window.partitionBy(*STORE_KEYS).orderBy("month")
    has_previous_month = F.lag("month").over(store_window) == F.add_months("month", -1)
    ranking = (
        aggregate_store_months(Sources(spark, source_dir))
        .withColumns(
            {
                "sales_rank": F.row_number().over(
                    country_window.orderBy(F.desc("sales"), "store")
                ),
                "country_sales": F.sum("sales").over(country_window),
            }
        )
        .withColumn(
            "previous_rank",
            F.when(has_previous_month, F.lag("sales_rank").over(store_window)),
        )
        .withColumns(
            {
                "places_gained": F.expr("previous_rank - sales_rank"),
                "share": percent("sales", "country_sales"),
            }
        )
    )
    return cast_to_schema(
        ranking,
        """country string, month date, store string, sales decimal(18,2), sales_rank int, previous_rank int,
        places_gained int, share decimal(18,2)""",
    )


def running_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a gap-filled daily series per store with month-to-date, year-to-date and trailing seven-day sales."""
    date_col = "business_date"
    series = fill_missing_days(
        store_days(Sources(spark, source_dir)), ["sales", "line_count"]
    ).withColumns(
        {
            "sales_mtd": F.sum("sales").over(
                Window.partitionBy(*STORE_KEYS, month_of(date_col)).orderBy(date_col)
            ),
            "sales_ytd": F.sum("sales").over(
                Window.partitionBy(*STORE_KEYS, F.year(date_col)).orderBy(date_col)
            ),
            "sales_7d": F.sum("sales").over(
                Window.partitionBy(*STORE_KEYS).orderBy(date_col).rowsBetween(-6, 0)
            ),
        }
    )
    return cast_to_schema(
        series,
        """country string, store string, business_date date, line_count bigint, sales decimal(18,2),
        sales_mtd decimal(18,2), sales_ytd decimal(18,2), sales_7d decimal(18,2)""",
    )


def fill_missing_days(daily_df: DataFrame, measures: list[str]) -> DataFrame:
    """Add a zero-filled row for every missing date between each store's first and last date."""
    next_date = F.lead("business_date").over(
        Window.partitionBy(*STORE_KEYS).orderBy("business_date")
    )
    return (
        daily_df.withColumn(
            "last_day", F.coalesce(F.date_sub(next_date, 1), "business_date")
        )
        .selectExpr(
            *STORE_KEYS,
            *measures,
            "posexplode(sequence(business_date, last_day)) AS (age, day)",
        )
        .selectExpr(
            *STORE_KEYS,
            "day AS business_date",
            *(f"if(age = 0, {name}, 0) AS {name}" for name in measures),
        )
    )


def silent_store_days(
    spark: SparkSession, source_dir: str, min_days: int = 2
) -> DataFrame:
    """Find gaps of at least ``min_days`` consecutive days in which a store has no orders.

    The reports only detect missing data for a whole country. ``trading_days`` counts the days in the gap
    on which other stores had orders, and ``ongoing`` is true if the gap extends to the country's latest date.
    """
    daily_orders = checkpoint(count_daily_store_orders(Sources(spark, source_dir)))
    country_window = Window.partitionBy("country")
    trading_days = (
        daily_orders.select("country", "business_date")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(country_window.orderBy("business_date")),
                "last_day_no": F.count("*").over(country_window),
                "last_day": F.max("business_date").over(country_window),
            }
        )
    )
    store_window = Window.partitionBy(*STORE_KEYS).orderBy("business_date")
    return (
        daily_orders.join(trading_days, ["country", "business_date"])
        .withColumns(
            {
                "next_day": F.lead("business_date").over(store_window),
                "next_day_no": F.lead("day_no").over(store_window),
            }
        )
        .withColumn("last_date", F.expr("coalesce(next_day - 1, last_day)"))
        .selectExpr(
            *STORE_KEYS,
            "business_date + 1 AS first_date",
            "last_date",
            "datediff(last_date, business_date) AS silent_days",
            "int(coalesce(next_day_no - 1, last_day_no) - day_no) AS trading_days",
            "next_day IS NULL AS ongoing",
        )
        .where(F.col("silent_days") >= min_days)
    )


def store_sales_anomalies(
    spark: SparkSession, source_dir: str, min_peers: int = 8, max_deviations: int = 5
) -> DataFrame:
    """Detect outliers in daily sales, relative to the store's median for the same weekday.

    An outlier is more than ``max_deviations`` times the median absolute deviation (``mad``) from the median.
    """
    weekday_window = Window.partitionBy(*STORE_KEYS, F.weekday("business_date"))
    # Compute medians in cents, where halves and quarters are exact in floating point.
    outliers = (
        store_days(Sources(spark, source_dir))
        .withColumn("cents", F.expr("bigint(sales * 100)"))
        .withColumns(
            {
                "peers": F.count("*").over(weekday_window),
                "median_cents": F.median("cents").over(weekday_window),
            }
        )
        .withColumn("deviation", F.expr("abs(cents - median_cents)"))
        .withColumn("mad_cents", F.median("deviation").over(weekday_window))
        .where(
            f"peers >= {min_peers} AND mad_cents > 0 AND deviation > {max_deviations} * mad_cents"
        )
        .selectExpr(
            "*",
            "bigint(median_cents * 4) * 0.0025 AS median_sales",
            "bigint(mad_cents * 4) * 0.0025 AS mad",
            "if(cents > median_cents, 'high', 'low') AS direction",
        )
    )
    return cast_to_schema(
        outliers,
        """country string, store string, business_date date, sales decimal(18,2), peers bigint,
        median_sales decimal(18,4), mad decimal(18,4), direction string""",
    )


def branch_user_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group branches into connected components by shared users, so that no user is double-counted.

    Each group is named after the branch that sorts first. The non-store channel is excluded from the graph.
    """
    sources = Sources(spark, source_dir)
    user_branches = (
        sources["res_users"]
        .withColumn(
            "branches",
            F.array_distinct(F.filter("branches", lambda branch: branch != CHANNEL)),
        )
        .selectExpr(
            "id AS user_id",
            "country",
            "array_min(branches) AS home",
            "explode(branches) AS branch",
        )
        .selectExpr(
            "*",
            "struct(country, branch) AS node",
            "struct(country, home AS branch) AS home_node",
        )
    )
    order_sales = sum_by(get_pos_lines(sources), ["order_id", "user_id"], ["sales"])
    user_sales = sum_by(
        order_sales.join(get_pos_orders(sources, [INVOICED]), "order_id"),
        ["user_id"],
        ["sales"],
    )
    # All of a user's branches belong to the same group, so it is enough to count the user at one of them.
    branch_totals = (
        user_branches.join(user_sales, "user_id", "left")
        .groupBy("country", "branch", "node")
        .agg(
            F.expr("count_if(branch = home) AS users"),
            F.expr("sum(if(branch = home, sales, 0)) AS sales"),
        )
    )
    group_window = Window.partitionBy("country", "group_name")
    branch_groups = (
        branch_totals.join(
            connected_components(user_branches, "node", "home_node"), "node", "left"
        )
        .withColumn("group_name", F.coalesce("component.branch", "branch"))
        .withColumns(
            {
                "group_branches": F.count("*").over(group_window),
                "group_users": F.sum("users").over(group_window),
                "group_sales": F.coalesce(F.sum("sales").over(group_window), F.lit(0)),
            }
        )
    )
    return cast_to_schema(
        branch_groups,
        """country string, branch string, group_name string, group_branches bigint, group_users bigint,
        group_sales decimal(18,2)""",
    )
