"""Stream-stream join of receipt lines to their orders, regardless of which arrives first.

Only ``loaded_at`` determines whether a line matches its order. A watermarked join would also depend on read order and
delay the newest unmatched lines. Instead, every line is written immediately as ``matched`` or ``waiting``; if a waiting
line's order is read later, the line is appended again as ``released``. The output is append-only.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import load_month
from tillbook.operators.frames import cast_to_schema
from tillbook.operators.key_ranges import key_range_filter
from tillbook.operators.skew import hot_keys, salted_join
from tillbook.sources.tables import Sources
from tillbook.storage import resolve_output_folder
from tillbook.streaming.batches import (
    BatchLog,
    for_each_batch,
    hold_batch,
    get_distinct_months,
)
from tillbook.streaming.compacted import CompactedLog

_LINE_SCHEMA = (
    "line_id bigint, country string, order_id bigint, price_subtotal decimal(18,2)"
)
_ARRIVED_LINE_SCHEMA = f"{_LINE_SCHEMA}, row_index bigint, loaded_at timestamp_ntz"
_MATCH_SCHEMA = "matched boolean, doc string, state string, wait_seconds bigint"
_ORDER_SCHEMA = (
    "order_id bigint, doc string, state string, order_loaded_at timestamp_ntz"
)


def stream_order_line_match(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    max_wait_hours: int = 8,
) -> DataFrame:
    """Join streamed receipt lines to streamed orders loaded at most ``max_wait_hours`` before or after them.

    Every line is returned, matched or not. ``wait_seconds`` is how long the line waited for its order to load.
    """
    sources = Sources(spark, source_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_order_line_match"
    lines = sources.stream("pos_order_line", files_per_batch).selectExpr(
        "id AS line_id",
        "_metadata.row_index",
        "country",
        "order_id",
        "price_subtotal",
        "loaded_at",
    )
    orders = sources.stream("pos_order", files_per_batch).selectExpr(
        "id AS order_id", "name AS doc", "state", "loaded_at"
    )
    matches = LineMatches(sources, folder, timedelta(hours=max_wait_hours))
    for_each_batch(
        lines.unionByName(orders, allowMissingColumns=True), folder, matches.add
    )
    return matches.read()


class LineMatches:
    """Persistent join state: all orders seen so far and the match outcome of every line."""

    def __init__(self, sources: Sources, folder: str, max_wait: timedelta):
        self.spark = sources.spark
        self.folder = folder
        self.max_wait = max_wait
        self._orders = CompactedLog(
            self.spark, f"{folder}/orders", _ORDER_SCHEMA, sorted_by="order_id"
        )
        self._lines = BatchLog(
            self.spark,
            f"{folder}/lines",
            f"{_ARRIVED_LINE_SCHEMA}, {_MATCH_SCHEMA}, outcome string",
            "outcome",
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Match the batch's lines against all orders so far, and retry waiting lines against its new orders."""
        batch_df = hold_batch(self.spark, batch_df, self.folder)
        partition_columns = {"month": load_month(), "batch": F.lit(batch_id)}
        new_orders = batch_df.where("line_id IS NULL").withColumn(
            "order_loaded_at", F.col("loaded_at")
        )
        self._orders.append(new_orders.withColumns(partition_columns), batch_id)

        months = self._months_in_reach(batch_df)
        joined_lines = self._match(
            batch_df.where("line_id IS NOT NULL"),
            self._orders.before(batch_id + 1, months),
        )
        outcomes = joined_lines.withColumn(
            "outcome", F.expr("if(matched, 'matched', 'waiting')")
        )
        if batch_id > 0:
            retried_lines = self._match(
                self._lines.before(batch_id, months).where("outcome = 'waiting'"),
                new_orders,
            )
            outcomes = outcomes.unionByName(
                retried_lines.where("matched").withColumn("outcome", F.lit("released"))
            )
        self._lines.append(outcomes.withColumns(partition_columns))

    def read(self) -> DataFrame:
        """Return each line once, with its latest match outcome."""
        all_lines = self._lines.read()
        released_ids = (
            all_lines.where("outcome = 'released'").select("line_id").distinct()
        )
        unmatched_lines = all_lines.where("outcome = 'waiting'").join(
            released_ids, "line_id", "left_anti"
        )
        return cast_to_schema(
            all_lines.where("outcome <> 'waiting'").unionByName(unmatched_lines),
            f"{_LINE_SCHEMA}, {_MATCH_SCHEMA}",
        )

    def _months_in_reach(self, batch_df: DataFrame) -> Collection[date]:
        first_month, last_month = (
            load_month(F.col("loaded_at") + offset)
            for offset in (-self.max_wait, self.max_wait)
        )
        month_ranges = batch_df.select(
            first_month.alias("first"), last_month.alias("last")
        ).distinct()
        return get_distinct_months(
            month_ranges.selectExpr(
                "explode(sequence(first, last, INTERVAL 1 MONTH)) AS month"
            )
        )

    def _match(self, lines: DataFrame, orders: DataFrame) -> DataFrame:
        orders = orders.where(key_range_filter("order_id", lines.select("order_id")))
        hot_order_ids = hot_keys(lines, "order_id")["order_id"]
        joined = salted_join(
            cast_to_schema(lines, _ARRIVED_LINE_SCHEMA),
            cast_to_schema(orders, _ORDER_SCHEMA),
            ["order_id"],
            hot_order_ids,
            "row_index",
            "left",
        )
        wait_interval = F.expr("order_loaded_at - loaded_at")
        is_matched = F.coalesce(
            F.abs(wait_interval) <= F.lit(self.max_wait), F.lit(False)
        )
        return joined.withColumns(
            {
                "matched": is_matched,
                "doc": F.when(is_matched, F.col("doc")),
                "state": F.when(is_matched, F.col("state")),
                "wait_seconds": F.when(
                    is_matched, F.greatest(wait_interval.cast("bigint"), F.lit(0))
                ),
            }
        )
