"""Reconcile sales order revenue between Guatemala's daily report and its other reports."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.pos import join_products, get_product_categories, users
from tillbook.functions.classify import seller_store
from tillbook.functions.dates import business_month
from tillbook.functions.numbers import safe_divide
from tillbook.operators.frames import cast_to_schema
from tillbook.rules import CONFIRMED_STATES, INVOICED
from tillbook.sources.schemas import SALE_PRODUCT_FK
from tillbook.sources.tables import Sources


def order_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a revenue bridge from confirmed orders to invoiced lines per store and month, changing one rule at a time.

    The daily report sums the invoiced amount of categorised lines of confirmed orders, in quetzals, by the order's
    date and user. The other reports sum the ordered amount of fully invoiced lines by the line's date and user, with
    no category filter or currency conversion. Each effect is measured with all preceding rule changes applied.
    """
    sources = Sources(spark, source_dir)
    categorised_products = (
        get_product_categories(sources)
        .where("category IS NOT NULL")
        .selectExpr("product_id", "true AS listed")
    )
    lines = sources["sale_order_line"].select("*", "_metadata.row_index")
    lines = join_products(lines, categorised_products, sources, "left", SALE_PRODUCT_FK)

    is_confirmed = F.col("state").isin(*CONFIRMED_STATES)
    is_invoiced = F.col("invoice_status") == INVOICED
    # A stage's amount is null for lines that the stage excludes.
    stage_amounts = {
        "confirmed": F.when(
            is_confirmed & F.col("listed"),
            _convert_to_quetzals("untaxed_amount_invoiced"),
        ),
        "category": F.when(
            is_confirmed, _convert_to_quetzals("untaxed_amount_invoiced")
        ),
        "status": F.when(is_invoiced, _convert_to_quetzals("untaxed_amount_invoiced")),
        "amount": F.when(is_invoiced, _convert_to_quetzals("price_subtotal")),
        "currency": F.when(is_invoiced, F.zeroifnull("price_subtotal")),
    }
    month_cols = [
        business_month("date_order").alias("order_month"),
        business_month("create_date").alias("line_month"),
    ]
    order_stores = (
        users(sources)
        .select("user_id", F.upper("order_label"))
        .toDF("order_uid", "order_store")
    )
    line_stores = (
        users(sources)
        .select("user_id", seller_store("till_label"))
        .toDF("create_uid", "line_store")
    )
    subtotals = (
        lines.groupBy(*month_cols, "order_uid", "create_uid")
        .agg(
            *(
                F.sum(amount.cast("decimal(28,6)")).alias(stage)
                for stage, amount in stage_amounts.items()
            )
        )
        .join(order_stores, "order_uid", "left")
        .join(line_stores, "create_uid", "left")
    )

    stages = {stage: f"order_month, order_store, {stage}" for stage in stage_amounts}
    stages |= {
        "date": "line_month, order_store, currency",
        "store": "line_month, line_store, currency",
    }
    stack_args = ", ".join(f"'{stage}', {columns}" for stage, columns in stages.items())
    unpivoted_df = subtotals.selectExpr(
        f"stack({len(stages)}, {stack_args}) AS (stage, month, store, sales)"
    )

    def sum_stage(stage: str) -> Column:
        return F.expr(f"round(sum(if(stage = '{stage}', sales, 0)), 2)")

    bridge = (
        unpivoted_df.where("sales IS NOT NULL")
        .groupBy("month", "store")
        .agg(
            sum_stage("confirmed").alias("confirmed_sales"),
            *(
                (sum_stage(stage) - sum_stage(prev_stage)).alias(f"{stage}_effect")
                for prev_stage, stage in pairwise(stages)
            ),
            sum_stage("store").alias("invoiced_sales"),
        )
    )
    return cast_to_schema(
        bridge,
        ", ".join(
            [
                "month date, store string",
                *(f"{name} decimal(18,2)" for name in bridge.columns[2:]),
            ]
        ),
    )


def _convert_to_quetzals(amount_col: str) -> Column:
    is_usd = F.col("x_studio_moneda") == "USD"
    return F.zeroifnull(
        F.when(is_usd, safe_divide(amount_col, "currency_rate", 6)).otherwise(
            F.col(amount_col)
        )
    )
