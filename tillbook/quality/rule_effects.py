"""Impact audits of the report rules: dropped rows, double counting, inflated totals and date shifts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.pos import (
    STORE_DAY_KEYS,
    get_dated_lines,
    get_indexed_lines,
    get_invoiced_orders,
    join_orders,
    join_products,
    join_stores,
    join_users,
    get_pos_lines,
    get_pos_orders,
    get_product_categories,
    get_session_stores,
    get_user_branches,
    users,
)
from tillbook.functions.classify import is_non_merchandise, merchandise_units
from tillbook.functions.columns import first_match
from tillbook.functions.dates import business_date, business_month
from tillbook.functions.numbers import safe_divide
from tillbook.operators.frames import sum_by, cast_to_schema
from tillbook.plans.catalog import SCHEDULE
from tillbook.plans.spec import ReportSpec
from tillbook.rules import CHANNEL, INVOICED, NON_MERCHANDISE
from tillbook.sources.tables import Sources


def merchandise_rule_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all four non-merchandise lists to every country and compare the resulting unit counts.

    A category is ``disputed`` if it matches some lists but not others.
    """
    sources = Sources(spark, source_dir)
    products = sum_by(
        get_pos_lines(sources),
        ["country", business_month("line_ts").alias("month"), "product_id"],
    )
    categories = sum_by(
        products.join(get_product_categories(sources), "product_id", "left"),
        ["country", "month", "category"],
    )
    exclusion_flags = {
        name: is_non_merchandise("category", rule)
        for name, rule in NON_MERCHANDISE.items()
    }
    comparison_df = categories.withColumns(
        {
            f"units_{name}": merchandise_units("units", flag)
            for name, flag in exclusion_flags.items()
        }
        | {
            "disputed": F.greatest(*exclusion_flags.values())
            != F.least(*exclusion_flags.values())
        }
    )
    return cast_to_schema(
        comparison_df,
        """country string, month date, category string, line_count bigint, sales decimal(18,2),
        units decimal(18,4), units_gt_pos decimal(18,4), units_gt_orders decimal(18,4),
        units_hn decimal(18,4), units_mx decimal(18,4), disputed boolean""",
    )


def dropped_revenue_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize all POS lines by outcome: ``reported``, or the first daily report rule that drops the line.

    The rules for each country come from its report spec.
    """
    sources = Sources(spark, source_dir)
    is_branch_model = _country_has_rule(lambda spec: spec.model == "till_branches")
    is_user_model = _country_has_rule(lambda spec: spec.model == "till_users")
    is_store_model = _country_has_rule(lambda spec: spec.model == "till_stores")
    uses_order_ts = _country_has_rule(lambda spec: spec.tills.clock == "order")
    drop_conditions = {
        "no_order": F.isnull("invoiced"),
        "no_date": F.isnull("month"),
        "not_invoiced": _country_has_rule(lambda spec: spec.tills.states == (INVOICED,))
        & ~F.col("invoiced"),
        "no_store": (is_store_model | is_user_model) & ~F.col("has_store"),
        "no_category": _country_has_rule(
            lambda spec: spec.tills.products.needs_category
        )
        & F.isnull("has_category"),
        "no_user": (is_user_model | is_branch_model) & F.isnull("branch_count"),
        "no_branch": is_branch_model & F.expr("branch_count = 0"),
        "channel": _country_has_rule(lambda spec: not spec.keep_channel)
        & F.col("only_channel"),
    }
    orders = join_stores(get_pos_orders(sources), sources, "left").selectExpr(
        "order_id",
        "order_ts",
        f"state <=> '{INVOICED}' AS invoiced",
        "store IS NOT NULL AS has_store",
    )
    products = get_product_categories(sources).where("category IS NOT NULL")
    user_lookup = users(sources).select(
        "user_id",
        F.zeroifnull(F.array_size("branches")).alias("branch_count"),
        F.forall("branches", lambda branch: branch.eqNullSafe(CHANNEL)).alias(
            "only_channel"
        ),
    )
    lines = join_users(get_indexed_lines(sources), user_lookup, sources)
    lines = join_products(
        lines,
        products.selectExpr("product_id", "true AS has_category"),
        sources,
        "left",
    )
    lines = (
        join_orders(lines, orders, sources, "left")
        .withColumn(
            "month",
            business_month(
                F.when(uses_order_ts, F.col("order_ts")).otherwise(F.col("line_ts"))
            ),
        )
        .withColumn("outcome", first_match(drop_conditions, "reported"))
    )
    return cast_to_schema(
        sum_by(lines, ["country", "month", "outcome"]),
        "country string, month date, outcome string, line_count bigint, sales decimal(18,2)",
    )


def _country_has_rule(predicate: Callable[[ReportSpec], bool]) -> Column:
    return F.col("country").isin(
        [spec.country for spec in SCHEDULE["daily"] if predicate(spec)]
    )


def branch_double_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much each branch's monthly sales are overstated by users assigned to multiple branches.

    ``fair_sales`` allocates a user's sales evenly across the entries in their branch list.
    """
    sources = Sources(spark, source_dir)
    order_sales = sum_by(
        get_pos_lines(sources), ["order_id", "country", "user_id"], ["sales"]
    )
    monthly_user_sales = sum_by(
        order_sales.join(get_invoiced_orders(sources), "order_id"),
        ["country", "month", "user_id"],
        ["sales"],
    )
    branch_sales = (
        monthly_user_sales.join(get_user_branches(sources), "user_id")
        .withColumn("fair_share", safe_divide("sales", "list_size"))
        .groupBy("country", "month", "branch")
        .agg(
            F.expr("count(*) AS users"),
            F.expr("count_if(list_size > 1) AS shared_users"),
            F.expr("sum(sales * listings) AS reported_sales"),
            F.expr("sum(fair_share * listings) AS fair_sales"),
        )
    )
    return cast_to_schema(
        branch_sales.selectExpr("*", "reported_sales - fair_sales AS overstated"),
        """country string, month date, branch string, users bigint, shared_users bigint,
        reported_sales decimal(18,2), fair_sales decimal(18,2), overstated decimal(18,2)""",
    )


def absolute_subtotal_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the store days where summing absolute user subtotals would count net refunds as sales."""
    sources = Sources(spark, source_dir)
    user_day_keys = ["country", "business_date", "user_id"]
    order_sales = sum_by(
        get_dated_lines(sources), ["order_id", *user_day_keys], ["sales"]
    )
    session_sales = sum_by(
        order_sales.join(get_pos_orders(sources, [INVOICED]), "order_id"),
        ["session_id", *user_day_keys],
        ["sales"],
    )
    subtotals = sum_by(
        session_sales.join(get_session_stores(sources), "session_id"),
        ["store", *user_day_keys],
        ["sales"],
    )
    inflated_days = (
        subtotals.join(users(sources), "user_id", "left_semi")
        .withColumn("store", F.upper("store"))
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            F.expr("count(*) AS subtotals"),
            F.expr("count_if(sales < 0) AS negative_subtotals"),
            F.expr("sum(sales) AS net_sales"),
            F.expr("sum(abs(sales)) AS reported_sales"),
        )
        .where("negative_subtotals > 0")
    )
    return cast_to_schema(
        inflated_days.selectExpr("*", "reported_sales - net_sales AS inflation"),
        """country string, store string, business_date date, subtotals bigint, negative_subtotals bigint,
        net_sales decimal(18,2), reported_sales decimal(18,2), inflation decimal(18,2)""",
    )


def business_day_clock_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each country's daily sales by line business date, order business date and calendar date.

    ``moved_lines`` and ``moved_orders`` count line/order date mismatches, attributed to the order's date.
    """
    sources = Sources(spark, source_dir)
    line_totals = sum_by(
        get_dated_lines(sources),
        [
            "order_id",
            "country",
            F.expr("business_date AS line_day"),
            F.expr("date(line_ts) AS calendar_day"),
        ],
    )
    orders = (
        get_pos_orders(sources)
        .where("order_ts IS NOT NULL")
        .withColumn("order_day", business_date("order_ts"))
    )
    # Keep the id only for the few orders that cross a day boundary, so the rest aggregate by date.
    moved_order_id = F.expr("if(line_day <> order_day, order_id, NULL) AS moved")
    date_totals = sum_by(
        line_totals.join(orders, "order_id"),
        ["country", "line_day", "order_day", "calendar_day", moved_order_id],
    )
    date_bases = ("line", "order", "calendar")
    daily_sales = (
        date_totals.unpivot(
            ["country", "moved", "sales", "line_count"],
            [f"{basis}_day" for basis in date_bases],
            "clock",
            "sale_date",
        )
        .withColumn("moved", F.expr("if(clock = 'order_day', moved, NULL)"))
        .groupBy("country", "sale_date")
        .agg(
            *(
                F.expr(f"sum(if(clock = '{basis}_day', sales, 0)) AS sales_by_{basis}")
                for basis in date_bases
            ),
            F.expr("sum(if(moved IS NULL, 0, line_count)) AS moved_lines"),
            F.expr("count(DISTINCT moved) AS moved_orders"),
        )
    )
    return cast_to_schema(
        daily_sales,
        """country string, sale_date date, sales_by_line decimal(18,2), sales_by_order decimal(18,2),
        sales_by_calendar decimal(18,2), moved_lines bigint, moved_orders bigint""",
    )
