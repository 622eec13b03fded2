"""Approximate analytics that use bounded-size sketches or sampling to avoid the cost of exact computation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.facts.pos import (
    STORE_KEYS,
    STORE_DAY_KEYS,
    get_dated_lines,
    join_stores,
    get_pos_lines,
    get_session_stores,
    aggregate_store_receipts,
)
from tillbook.functions.dates import business_month, month_of
from tillbook.operators.frames import sum_by, sums, cast_to_schema
from tillbook.rules import INVOICED
from tillbook.sources.sinks import write_table
from tillbook.sources.tables import Sources
from tillbook.storage import resolve_output_folder

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_invoice_counts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch of invoices per store and day, then merge them to estimate longer periods.

    Exact daily distinct counts are not additive because an invoice may have lines on two days.
    Sketches can be merged without double counting.
    """
    sources = Sources(spark, source_dir)
    invoice_hash = F.when(F.isnotnull("doc"), F.xxhash64("store", "doc"))
    sketches_df = (
        aggregate_store_receipts(get_dated_lines(sources), sources)
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            *sums("line_count"),
            F.hll_sketch_agg(invoice_hash, SKETCH_PRECISION).alias("sketch"),
        )
    )
    return estimate_invoices_from_sketches(
        write_table(
            sketches_df, f"{resolve_output_folder(spark, output_dir)}/invoice_sketches"
        )
    )


def estimate_invoices_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Roll up any set of store-day sketches to line counts and estimated invoice counts.

    Results are returned at store-month, country-month and country grain.
    """
    merge_aggs = [*sums("line_count"), F.hll_union_agg("sketch").alias("sketch")]
    store_months_df = sketches_df.groupBy(
        *STORE_KEYS, month_of("business_date").alias("month")
    ).agg(*merge_aggs)
    rollup_cols = ["country", "month", "store"]
    return (
        store_months_df.groupingSets(
            [rollup_cols, rollup_cols[:2], rollup_cols[:1]], *rollup_cols
        )
        .agg(*merge_aggs)
        .selectExpr(
            "nvl2(store, 'store_month', nvl2(month, 'country_month', 'country')) AS grain",
            *STORE_KEYS,
            "month",
            "line_count",
            "hll_sketch_estimate(sketch) AS invoices",
        )
    )


def approx_ticket_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of invoiced order totals per country and month.

    Percentiles show the shape of the distribution, which the mean alone hides.
    """
    sources = Sources(spark, source_dir)
    order_totals_df = sum_by(get_pos_lines(sources), ["order_id"], ["sales"]).join(
        _get_invoiced_receipts(sources), "order_id"
    )
    stats_df = order_totals_df.groupBy("country", "month").agg(
        F.expr("count(*) AS orders"),
        F.expr("min(sales) AS min_ticket"),
        F.expr("max(sales) AS max_ticket"),
        F.percentile_approx(
            F.expr("bigint(sales * 100)"), [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
        ).alias("cents"),
    )
    return cast_to_schema(
        stats_df.selectExpr(
            "*",
            "cents[0] * 0.01 AS p50",
            "cents[1] * 0.01 AS p90",
            "cents[2] * 0.01 AS p99",
        ),
        """country string, month date, orders bigint, min_ticket decimal(18,2), max_ticket decimal(18,2),
        p50 decimal(18,2), p90 decimal(18,2), p99 decimal(18,2)""",
    )


def approx_frequent_products(
    spark: SparkSession, source_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find products on at least ``min_share`` of a country's lines, using one frequent-items sketch per country.

    The error in each estimated share is below ``min_share / 4``, so a threshold of ``0.75 * min_share``
    gives no false negatives and excludes every product whose true share is below ``min_share / 2``.
    """
    share_threshold = 0.75 * min_share
    top_k = int(2 / min_share)
    max_items_tracked = int(20 / min_share)
    return (
        get_pos_lines(Sources(spark, source_dir))
        .where("product_id IS NOT NULL")
        .groupBy("country")
        .agg(
            F.expr("count(*) AS country_lines"),
            F.expr(
                f"approx_top_k(product_id, {top_k}, {max_items_tracked}) AS frequent"
            ),
        )
        .selectExpr(
            "country",
            "inline(frequent) AS (product_id, line_estimate)",
            "country_lines",
        )
        .where(F.col("line_estimate") >= F.col("country_lines") * share_threshold)
    )


def audit_order_sample(
    spark: SparkSession, source_dir: str, draws: int = 5, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``draws`` invoiced receipts per store and month for POS audits.

    Receipts with the lowest order ID hashes are selected, so the sample is deterministic for a given dataset
    and seed. ``weight`` is the sampling weight: the number of receipts each sampled receipt represents.
    """
    sources = Sources(spark, source_dir)
    stratum_keys = [*STORE_KEYS, "month"]
    receipts_df = _get_invoiced_receipts(sources)
    session_counts_df = receipts_df.groupBy("session_id", "country", "month").agg(
        F.expr("count(*) AS stratum_orders")
    )
    stratum_sizes_df = sum_by(
        session_counts_df.join(get_session_stores(sources), "session_id"),
        stratum_keys,
        ["stratum_orders"],
    )
    sampling_window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), "order_id"), "order_id"
    )
    sample_df = (
        join_stores(receipts_df, sources)
        .withColumn("draw_no", F.row_number().over(sampling_window))
        .where(F.col("draw_no") <= draws)
        .join(stratum_sizes_df, stratum_keys)
    )
    return cast_to_schema(
        sample_df.withColumn(
            "weight", F.expr(f"stratum_orders / least(stratum_orders, {draws})")
        ),
        """country string, store string, month date, draw_no int, order_id bigint, stratum_orders bigint,
        weight double""",
    )


def _get_invoiced_receipts(sources: Sources) -> DataFrame:
    """Return invoiced orders with a non-null creation date, taking ``country`` and ``month`` from the order header."""
    orders_df = sources["pos_order"].where(
        (F.col("state") == INVOICED) & F.isnotnull("create_date")
    )
    month = business_month("create_date").alias("month")
    return orders_df.select(F.expr("id AS order_id"), "session_id", "country", month)
