"""Copies of the growing source tables, partitioned by country and month so that reads can prune by period."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import business_date, first_run_after, month_of
from tillbook.operators.controls import check_control_totals
from tillbook.operators.frames import union_by_name, cast_to_schema
from tillbook.operators.literals import literal_table
from tillbook.operators.observed import write_with_metrics
from tillbook.plans.calendar import DEFAULT_RUN_DATE, as_date
from tillbook.session import map_concurrently
from tillbook.sources.dated import (
    DATED_COPY_MARKER,
    ID_RANGE_COLUMNS,
    MonthlyIdRanges,
    get_date_partitions,
    get_stored_date_partitions,
)
from tillbook.sources.sinks import (
    list_partition_values,
    partition_writer,
    read_table,
    rebalance,
)
from tillbook.sources.tables import Sources
from tillbook.storage import resolve_output_folder, touch
from tillbook.streaming.batches import for_each_batch, hold_batch

_LOAD_NUMBERS = (1, 2)
# The initial load stages the full history, which takes up disk space alongside the published tables.
_STAGING_CODEC = "zstd"
_ARRAY_SUM_TEMPLATE = "aggregate({}, CAST(0 AS DECIMAL(28, 2)), (sum, x) -> CAST(sum + coalesce(x, 0) AS DECIMAL(28, 2)))"


class _SourceExpressions(NamedTuple):
    """SQL expressions for a source table's amount and country."""

    amount: str
    country: str = "country"


_SOURCE_EXPRESSIONS = {
    "pos_order": _SourceExpressions("0"),
    "pos_order_line": _SourceExpressions("price_subtotal"),
    "sale_order_line": _SourceExpressions("price_subtotal", "'GT'"),
    "ledger_document": _SourceExpressions(
        _ARRAY_SUM_TEMPLATE.format("doc_lines.line_total")
    ),
    "journal_entry": _SourceExpressions(
        _ARRAY_SUM_TEMPLATE.format("entry_lines.debit")
    ),
    "flat_invoice": _SourceExpressions("total_price", "'PE'"),
    "branch_movement": _SourceExpressions("total", "'VE'"),
}


def dated_source_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Copy the seven growing source tables, adding ``business_date``, and return the stored totals per date.

    Rows visible to the run on ``run_date`` form the initial load; all others form the incremental load. Each call
    reads only new files, in a single pass. Row counts and amounts are collected per load while reading and reconciled
    with a staged copy before it is published. Each load has its own partition within a month, so existing data is not
    rewritten and replays are idempotent. Undated rows have a null month.

    Once the other five tables are landed alongside them, ``<output_dir>/dated_sources`` can be used as a source
    folder, from which reports read only the dates they need.
    """
    sources = Sources(spark, source_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/dated_sources"

    def load_table(table: str) -> DataFrame:
        source_exprs = _SOURCE_EXPRESSIONS[table]
        path = f"{folder}/{table}.parquet"
        progress_dir = f"{folder}/progress/{table}"
        amount_expr, date_partitions = (
            f"coalesce({source_exprs.amount}, 0)",
            get_date_partitions(table),
        )
        if list_partition_values(spark, path, "country"):
            # All partition folders must have the same depth, so an existing table keeps its partitioning scheme.
            date_partitions = get_stored_date_partitions(
                table, spark.read.parquet(path).schema
            )
        partition_columns = [
            "country",
            *(partition.month for partition in date_partitions),
            "load",
            "batch",
        ]
        load_number_expr = F.when(
            first_run_after("loaded_at") <= as_date(run_date), _LOAD_NUMBERS[0]
        ).otherwise(_LOAD_NUMBERS[1])
        stream_df = sources.stream(table, files_per_batch).withColumns(
            {"country": F.expr(source_exprs.country), "load": load_number_expr}
        )
        for day_boundary, date_column, month_column in date_partitions:
            stream_df = stream_df.withColumn(
                date_column, business_date(*day_boundary)
            ).withColumn(month_column, month_of(date_column))
        control_exprs = {
            f"load_{load_number}_{name}": F.expr(
                f"CAST(if(load = {load_number}, {value}, 0) AS decimal(28,2))"
            )
            for load_number in _LOAD_NUMBERS
            for name, value in (("rows", 1), ("amount", amount_expr))
        }

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            metric_exprs = {name: F.sum(expr) for name, expr in control_exprs.items()}
            staged_df, source_totals = write_with_metrics(
                batch_df,
                lambda df: hold_batch(spark, df, progress_dir, _STAGING_CODEC),
                metric_exprs,
            )
            stats_df = staged_df.withColumns(control_exprs)
            if table in ID_RANGE_COLUMNS:
                # Compute both the control totals and the ID ranges in one pass over the staged copy.
                stats_df = MonthlyIdRanges.summary(
                    stats_df, ID_RANGE_COLUMNS[table], control_exprs
                )
            actual_df = stats_df.select(*control_exprs)
            expected_df = literal_table(
                spark, [tuple(source_totals.values())], actual_df.schema.toNullable()
            )
            check_control_totals(table, expected_df, actual_df)
            if table in ID_RANGE_COLUMNS:
                MonthlyIdRanges(spark, path).add(stats_df, is_first=batch_id == 0)
            rebalanced_df = rebalance(
                staged_df.withColumn("batch", F.lit(batch_id)), partition_columns
            )
            partition_writer(
                rebalanced_df.sortWithinPartitions(*partition_columns, "business_date"),
                partition_columns,
            ).parquet(path)

        for_each_batch(stream_df, progress_dir, publish_batch)
        touch(spark, f"{path}/{DATED_COPY_MARKER}")
        summary_df = (
            read_table(spark, path, stream_df.schema)
            .groupBy("country", "business_date")
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr("count_if(load = 2) AS added_rows"),
                F.expr(f"sum({amount_expr}) AS amount"),
                F.expr("max(loaded_at) AS last_loaded_at"),
            )
        )
        return cast_to_schema(
            summary_df.withColumn("table_name", F.lit(table)),
            """table_name string, country string, business_date date, row_count bigint, added_rows bigint,
            amount decimal(18,2), last_loaded_at timestamp_ntz""",
        )

    return union_by_name(map_concurrently(spark, load_table, _SOURCE_EXPRESSIONS))
