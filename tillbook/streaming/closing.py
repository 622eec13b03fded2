"""An append-only feed of closed business days. Output layout::

    open_orders/   lines loaded by their day's deadline, aggregated per order and day
    closed_days/   the feed
    closed/        state listing the days in the feed; written last
    set_aside/     rows permanently excluded from the feed, with the reason

The feed gains a partition only when a day closes, and the other tables are compacted as batches arrive, so the file
count does not grow in proportion to the batch count.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.pos import (
    STORE_DAY_KEYS,
    normalize_pos_lines,
    join_stores,
    get_pos_orders,
    prefilter_orders_by_lines,
)
from tillbook.functions.columns import first_match
from tillbook.functions.dates import business_date, is_in_dates, load_month, month_of
from tillbook.operators.frames import sum_with_invoices, cast_to_schema
from tillbook.rules import CUTOFF_HOUR, RUN_HOUR
from tillbook.sources.state import StateFile
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint, resolve_output_folder
from tillbook.streaming.batches import BatchLog, for_each_batch
from tillbook.streaming.compacted import CompactedLog
from tillbook.streaming.order_days import ORDER_DAY_SCHEMA, OrderDayAggregates

_STORE_DAY_SCHEMA = """country string, store string, business_date date, line_count bigint, sales decimal(18,2),
    units decimal(18,4), invoices bigint"""
_EXCLUDED_ROW_SCHEMA = f"reason string, line_id bigint, line_ts timestamp_ntz, loaded_at timestamp_ntz, {ORDER_DAY_SCHEMA}"


def incremental_daily_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    cutoff_hour: int = CUTOFF_HOUR,
    lateness_hours: int = RUN_HOUR - CUTOFF_HOUR,
    as_of: datetime | None = None,
) -> DataFrame:
    """Append each store's final daily totals exactly once, when the load watermark passes the day's deadline.

    The deadline is ``lateness_hours`` after the business day ends. Only ``loaded_at`` determines whether a line is on
    time and whether a day can close, so clock skew on one POS terminal affects no other lines. Closing a day requires
    two distinct lines loaded after its deadline, so a single bad ``loaded_at`` cannot close it, and neither can a whole
    file timestamped months ahead (see ``LoadWatermark``). If ``as_of`` (the current time) is given, the watermark
    ignores later loads. Days are closed after all available data has been read, so batch boundaries do not matter.
    Every line ends up in a closed day, in an open day, or in ``set_aside`` as undated, late, future-dated, delivered
    after its day was closed, or missing a store.
    """
    feed = DailyFeed(
        Sources(spark, source_dir),
        f"{resolve_output_folder(spark, output_dir)}/incremental_daily_sales",
        24 + cutoff_hour + lateness_hours,
        as_of,
    )
    lines_df = normalize_pos_lines(
        feed.sources.stream("pos_order_line", files_per_batch)
    )
    for_each_batch(
        lines_df.withColumn("business_date", business_date("line_ts", cutoff_hour)),
        feed.folder,
        feed.take,
    )
    feed.close_due_days()
    return feed.closed_days.read().drop("month", "batch")


class DailyFeed:
    """Manages the feed's tables. A day's deadline is ``deadline_hours`` after 00:00 on its date."""

    def __init__(
        self,
        sources: Sources,
        folder: str,
        deadline_hours: int = 24 + RUN_HOUR,
        as_of: datetime | None = None,
    ):
        self.sources = sources
        self.folder = folder
        self.closed_days = BatchLog(
            sources.spark, f"{folder}/closed_days", _STORE_DAY_SCHEMA
        )
        self._deadline_hours = deadline_hours
        self._as_of = as_of
        self._orders = OrderDayAggregates(sources.spark, f"{folder}/open_orders")
        self._closings = StateFile(sources.spark, f"{folder}/closed")
        self._refused = CompactedLog(
            sources.spark, f"{folder}/set_aside/lines", _EXCLUDED_ROW_SCHEMA, "reason"
        )
        self._storeless = CompactedLog(
            sources.spark,
            f"{folder}/set_aside/orders",
            ORDER_DAY_SCHEMA,
            "business_date",
        )

    def take(self, lines_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's valid lines to their open days and write the rejected lines to ``set_aside``."""
        deadline = F.expr(
            f"CAST(business_date AS timestamp_ntz) + INTERVAL {self._deadline_hours} HOURS"
        )
        rejection_rules = {
            "undated": F.isnull("line_ts"),
            "late": F.col("loaded_at") > deadline,
            "future_dated": F.expr("line_ts > loaded_at + INTERVAL 1 DAY"),
            "day_closed": is_in_dates("business_date", self._closed()),
        }
        lines_df = lines_df.withColumns(
            {
                "reason": first_match(rejection_rules),
                "month": load_month(),
                "batch": F.lit(batch_id),
            }
        )
        self._refused.append(lines_df.where("reason IS NOT NULL"), batch_id)
        self._orders.add(lines_df, "reason IS NULL", batch_id, self._as_of)

    def close_due_days(self) -> None:
        """Append the open days whose deadline has passed. Stores are joined only now, so orders may arrive late."""
        closed_dates = self._closed()
        watermark = self._orders.frontier().passed(self._as_of)
        deadline_offset = timedelta(hours=self._deadline_hours)
        due_dates = {
            day
            for day in self._orders.days() - closed_dates
            if watermark
            and watermark - datetime.combine(day, time()) >= deadline_offset
        }
        if not due_dates:
            return
        closing_id = self._closings.load().get("count", 0)
        partition_exprs = {
            "month": month_of("business_date"),
            "batch": F.lit(closing_id),
        }
        orders_df = self._orders.read(due_dates)
        sources = prefilter_orders_by_lines(orders_df, self.sources)
        enriched_df = checkpoint(
            orders_df.join(
                join_stores(get_pos_orders(sources), sources), "order_id", "left"
            )
        )
        self._storeless.append(
            enriched_df.where("store IS NULL").withColumns(partition_exprs), closing_id
        )
        self.closed_days.append(
            sum_with_invoices(
                enriched_df.where("store IS NOT NULL"), STORE_DAY_KEYS
            ).withColumns(partition_exprs)
        )
        self._closings.save(
            {"count": closing_id + 1, "days": sorted(closed_dates | due_dates)}
        )

    def open_orders(self) -> DataFrame:
        """Return the per-order totals for the days that are still open."""
        return self._orders.read(self._orders.days() - self._closed())

    def set_aside(self) -> DataFrame:
        """Return the lines permanently excluded from the feed. Lines without a store are aggregated per order."""
        no_store_df = self._storeless.read().withColumn("reason", F.lit("no_store"))
        return cast_to_schema(
            self._refused.read().unionByName(no_store_df, allowMissingColumns=True),
            _EXCLUDED_ROW_SCHEMA,
        )

    def _closed(self) -> set[date]:
        return set(map(date.fromisoformat, self._closings.load().get("days", [])))
