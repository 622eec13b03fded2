"""Incrementally maintained store summaries with exact invoice counts.

Sales and units are additive. Invoice counts are not, because one invoice's lines may span several batches.
Each batch's documents are therefore logged, and only those absent from earlier batches increase the count.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.flat import normalize_invoice_lines
from tillbook.facts.pos import (
    STORE_DAY_KEYS,
    normalize_pos_lines,
    join_stores,
    get_pos_orders,
    prefilter_orders_by_lines,
)
from tillbook.functions.columns import first_match
from tillbook.functions.dates import business_date, is_loaded_on_time, month_of
from tillbook.functions.measures import average_ticket, growth_pct
from tillbook.operators.frames import MEASURES, sums, cast_to_schema
from tillbook.operators.key_ranges import key_range_filter
from tillbook.sources.sinks import build_overwrite_writer
from tillbook.sources.staged import StagedTable
from tillbook.sources.state import StateFile
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint, resolve_output_folder
from tillbook.streaming.batches import for_each_batch
from tillbook.streaming.compacted import CompactedLog

_MEASURE_SCHEMA = "line_count bigint, sales decimal(18,2), units decimal(18,4)"
# A load period's ID is the micro-batch ID followed by the period's start date as eight digits (yyyyMMdd).
_PERIODS_PER_BATCH = 100_000_000
_STORE_DAY_KEY_SCHEMA = "country string, store string, business_date date"
_ORDER_DAY_SCHEMA = f"""period int, country string, business_date date, order_id bigint, {_MEASURE_SCHEMA},
    last_loaded_at timestamp_ntz"""
_STORE_DAY_COLUMNS = (*STORE_DAY_KEYS, "line_count", "sales", "units", "invoices")
_STORE_MONTH_SCHEMA = """month date, store_name string, sales decimal(18,2), units decimal(18,4), invoices bigint,
    through_date date, ticket bigint, sales_ly decimal(18,2), sales_growth decimal(18,2)"""


class StoreDayAggregates:
    """A table of POS sales per country, store and business date, updated incrementally from new files.

    A line that arrives before its order is buffered in ``waiting`` and counted in the batch that contains the order.
    """

    def __init__(self, sources: Sources, folder: str):
        self.sources = sources
        self.folder = folder
        base_schema = (
            f"{_STORE_DAY_KEY_SCHEMA}, {_MEASURE_SCHEMA}, last_loaded_at timestamp_ntz"
        )
        self.documents = CompactedLog(
            sources.spark,
            f"{folder}/documents",
            f"{base_schema}, doc string, period int",
            sorted_by="business_date",
        )
        self.table = StagedTable(
            sources.spark,
            f"{folder}/store_days",
            f"{base_schema}, invoices bigint, periods array<int>, month date",
            "month",
        )
        self._waiting = CompactedLog(
            sources.spark, f"{folder}/waiting", _ORDER_DAY_SCHEMA, sorted_by="order_id"
        )
        self._logged = StateFile(sources.spark, f"{folder}/logged")

    def arrivals(self, files_per_batch: int | None) -> DataFrame:
        """Return a stream of new lines with their ``business_date``, unioned with new order IDs as ``new_order``."""
        lines = normalize_pos_lines(
            self.sources.stream("pos_order_line", files_per_batch)
        )
        orders = self.sources.stream("pos_order", files_per_batch).selectExpr(
            "id AS new_order"
        )
        return lines.withColumn("business_date", business_date("line_ts")).unionByName(
            orders, allowMissingColumns=True
        )

    def add(self, lines: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        """Merge ``lines``, the dated lines selected from ``batch_df``, into the table one ``period`` at a time."""
        if self._logged.load() != {"batch": batch_id}:
            self._log(
                lines,
                batch_df.where("new_order IS NOT NULL").selectExpr(
                    "new_order AS order_id"
                ),
                batch_id,
            )
            self._logged.save({"batch": batch_id})
        for period_id in self.documents.latest_batches():
            if self.table.needs(f"batch-{period_id}"):
                self._merge(period_id)

    def _log(self, lines: DataFrame, new_orders: DataFrame, batch_id: int) -> None:
        day_keys = ["period", "country", "business_date"]
        lines = lines.withColumnRenamed("loaded_at", "last_loaded_at")
        orders = cast_to_schema(
            _aggregate_by_keys(
                lines, [*day_keys, "order_id"], MEASURES, "last_loaded_at"
            ),
            _ORDER_DAY_SCHEMA,
        )
        if batch_id > 0:
            waiting = self._waiting.before(batch_id).where(
                key_range_filter("order_id", new_orders)
            )
            orders = orders.union(
                cast_to_schema(
                    waiting.join(new_orders, "order_id", "left_semi"), _ORDER_DAY_SCHEMA
                )
            )
        orders = checkpoint(orders)
        sources = prefilter_orders_by_lines(orders, self.sources)
        joined = checkpoint(
            orders.join(
                get_pos_orders(sources).selectExpr("*", "true AS known"),
                "order_id",
                "left",
            )
        )
        # Waiting lines are looked up by order, never by date, so they all share one placeholder month partition.
        waiting_partition_columns = {
            "month": F.expr("DATE '1970-01-01'"),
            "batch": F.lit(batch_id),
        }
        self._waiting.append(
            joined.where("known IS NULL").withColumns(waiting_partition_columns),
            batch_id,
        )
        receipts = join_stores(joined.where("known"), sources)
        partition_columns = {
            "month": month_of("business_date"),
            "batch": F.expr(f"{batch_id * _PERIODS_PER_BATCH}L + period"),
        }
        documents = _aggregate_by_keys(
            receipts, [*day_keys, "store", "doc"], MEASURES, "last_loaded_at"
        )
        self.documents.append(documents.withColumns(partition_columns), batch_id)

    def _merge(self, period_id: int) -> None:
        """Upsert one logged period: increment existing store days and insert new ones."""
        keys = [*STORE_DAY_KEYS, "month"]
        period_documents, months = self.documents.of(period_id)
        merged = (
            _merge_batch(
                self.table.read(months),
                period_documents,
                self.documents.earlier_like(period_documents, period_id, months),
                keys,
            )
            .groupBy(*keys)
            .agg(
                *sums(*MEASURES, "invoices"),
                F.expr(
                    "array_union(flatten(collect_list(periods)), collect_set(period)) AS periods"
                ),
                F.expr("max(last_loaded_at) AS last_loaded_at"),
            )
        )
        self.table.replace(f"batch-{period_id}", merged)


def late_rows_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_length: Literal["week", "month", "quarter"] = "quarter",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update a store-day table by merging the receipt lines of each load period, oldest first.

    Each run reads only new files, regardless of their ``loaded_at``, and a restart resumes from the first
    unmerged period. Lines are buffered until their orders arrive. The table always equals a full recomputation over
    all lines, and ``batches`` counts the load periods that contributed lines to a store day.
    """
    store_days = StoreDayAggregates(
        Sources(spark, source_dir),
        f"{resolve_output_folder(spark, output_dir)}/late_rows_merge",
    )
    period_start = F.trunc(F.expr("date(loaded_at)"), batch_length)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df.where("line_ts IS NOT NULL").withColumn(
            "period", F.date_format(period_start, "yyyyMMdd")
        )
        store_days.add(lines, batch_df, batch_id)

    for_each_batch(
        store_days.arrivals(files_per_batch), store_days.folder, process_batch
    )
    return store_days.table.read().selectExpr(
        *_STORE_DAY_COLUMNS, "bigint(size(periods)) AS batches", "last_loaded_at"
    )


def stream_daily_store_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain sales, units and invoices per store and business day from the stream of receipt lines.

    A day's cutoff is its reporting run, eight hours after the day ends. Lateness is determined by a line's
    ``loaded_at`` rather than a watermark, so the result does not depend on micro-batch boundaries. Late and
    undated lines are written to ``set_aside``, and lines without an order are buffered until it arrives.
    """
    store_days = StoreDayAggregates(
        Sources(spark, source_dir),
        f"{resolve_output_folder(spark, output_dir)}/stream_daily_store_sales",
    )
    rejection_reason = first_match(
        {"undated": F.isnull("line_ts"), "late": ~is_loaded_on_time()}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = (
            batch_df.where("new_order IS NULL")
            .drop("new_order")
            .withColumn("reason", rejection_reason)
        )
        build_overwrite_writer(lines.where("reason IS NOT NULL")).parquet(
            f"{store_days.folder}/set_aside/batch={batch_id}"
        )
        store_days.add(
            lines.where("reason IS NULL").withColumn("period", F.lit(0)),
            batch_df,
            batch_id,
        )

    for_each_batch(
        store_days.arrivals(files_per_batch), store_days.folder, process_batch
    )
    return store_days.table.read().select(*_STORE_DAY_COLUMNS)


def stream_month_to_date(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain Peru's month-to-date store metrics and year-over-year growth from the stream of invoice lines.

    Late lines are never dropped. A line for a past month also updates the growth of the same month a year later.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_month_to_date"
    document_schema = (
        f"store_name string, doc string, {_MEASURE_SCHEMA}, through_date date"
    )
    document_log = CompactedLog(
        spark, f"{folder}/documents", document_schema, sorted_by="doc"
    )
    table = StagedTable(spark, f"{folder}/store_months", _STORE_MONTH_SCHEMA, "month")
    keys = ["month", "store_name"]
    stream = (
        normalize_invoice_lines(
            Sources(spark, source_dir).stream("flat_invoice", files_per_batch)
        )
        .where("business_date IS NOT NULL")
        .withColumn("month", month_of("business_date"))
        .withColumnsRenamed(
            {"store_key": "store_name", "business_date": "through_date"}
        )
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        if not table.needs(f"batch-{batch_id}"):
            return
        batch_documents = _aggregate_by_keys(
            lines, [*keys, "doc"], MEASURES, "through_date"
        )
        document_log.append(
            batch_documents.withColumn("batch", F.lit(batch_id)), batch_id
        )
        logged_documents, months = document_log.of(batch_id)
        affected_months = {
            *months,
            *(month.replace(year=month.year + 1) for month in months),
        }
        prior_year_months = {month.replace(year=month.year - 1) for month in months}
        combined = _merge_batch(
            table.read(affected_months | prior_year_months),
            logged_documents,
            document_log.earlier_like(logged_documents, batch_id, months),
            keys,
        )
        merged = _aggregate_by_keys(
            combined, keys, ["sales", "units", "invoices"], "through_date"
        )
        table.replace(
            f"batch-{batch_id}",
            _with_growth(merged).where(F.col("month").isin(*affected_months)),
        )

    for_each_batch(stream, folder, process_batch)
    return table.read()


def _with_growth(store_months: DataFrame) -> DataFrame:
    prior_year_sales = F.expr(
        """sum(sales) OVER (PARTITION BY store_name, month(month) ORDER BY year(month)
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    )
    return store_months.withColumn(
        "sales_ly", F.zeroifnull(prior_year_sales)
    ).withColumns(
        {
            "ticket": average_ticket("sales", "invoices"),
            "sales_growth": growth_pct("sales", "sales_ly"),
        }
    )


def _merge_batch(
    existing_df: DataFrame,
    documents: DataFrame,
    previous_documents: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Union existing rows with the batch's increments: its measures, plus one invoice per new document."""

    def select_document_keys(df: DataFrame) -> DataFrame:
        # Wrap the join key in a struct so that null key fields compare as equal.
        return df.where("doc IS NOT NULL").selectExpr(
            f"struct({', '.join(keys)}, doc) AS document"
        )

    batch_keys = select_document_keys(documents)
    # Semi-join the history to this batch's documents first, to avoid shuffling it when the batch is small.
    seen_keys = select_document_keys(previous_documents).join(
        batch_keys, "document", "left_semi"
    )
    new_invoices = batch_keys.join(seen_keys, "document", "left_anti").selectExpr(
        "document.*", "1 AS invoices"
    )
    increments = documents.selectExpr("*", "0 AS invoices").unionByName(
        new_invoices, allowMissingColumns=True
    )
    return existing_df.unionByName(increments, allowMissingColumns=True)


def _aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], sum_columns: Sequence[str], max_column: str
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *sums(*sum_columns), F.expr(f"max({max_column}) AS {max_column}")
    )
