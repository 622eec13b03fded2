"""The layout of date-partitioned source tables, and the filters that prune their partitions.

These tables are partitioned by ``month``, with files sorted by ``business_date``. Spark cannot skip data based on a
timestamp without time zone, but it does prune partitions and row groups on these two columns. Sales order lines
are reported by both the header timestamp and the line timestamp, so they are also subpartitioned by ``line_month``.
"""

from collections.abc import Collection, Iterable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillbook.functions.columns import any_of
from tillbook.operators.frames import sums
from tillbook.operators.key_ranges import bucket_ranges, key_buckets, merge_ranges
from tillbook.operators.literals import literal_table
from tillbook.plans.calendar import Calendar
from tillbook.rules import CUTOFF_HOUR
from tillbook.sources.state import StateFile
from tillbook.storage import exists, list_entry_names

# Marker file that distinguishes an empty table copy from a directory whose data files are missing.
DATED_COPY_MARKER = "_dated_copy"
# The join key used to look up a table's rows when a report is dated by another table's timestamp.
ID_RANGE_COLUMNS = {
    "pos_order": "id",
    "pos_order_line": "order_id",
    "ledger_document": "doc_entry",
}


class DayBoundary(NamedTuple):
    """The event-time column of a row, and the hour at which its business day starts."""

    column: str
    cutoff_hour: int = 0


PARTITION_DAY_BOUNDARIES = {
    "pos_order": DayBoundary("create_date", CUTOFF_HOUR),
    "pos_order_line": DayBoundary("create_date", CUTOFF_HOUR),
    "sale_order_line": DayBoundary("date_order", CUTOFF_HOUR),
    "ledger_document": DayBoundary("doc_date"),
    "journal_entry": DayBoundary("ref_date"),
    "flat_invoice": DayBoundary("document_date"),
    "branch_movement": DayBoundary("f_fecha"),
}


class DatePartition(NamedTuple):
    """The names of the ``day`` and ``month`` columns derived from one day boundary, ``clock``."""

    clock: DayBoundary
    day: str = "business_date"
    month: str = "month"

    def fields(self) -> list[StructField]:
        return [StructField(self.day, DateType()), StructField(self.month, DateType())]


_SECONDARY_DATE_PARTITIONS = {
    "sale_order_line": (
        DatePartition(
            DayBoundary("create_date", CUTOFF_HOUR), "line_date", "line_month"
        ),
    )
}


def get_date_partitions(table: str) -> tuple[DatePartition, ...]:
    """Return a table's date partitions, from outermost to innermost."""
    return (
        (
            DatePartition(PARTITION_DAY_BOUNDARIES[table]),
            *_SECONDARY_DATE_PARTITIONS.get(table, ()),
        )
        if table in PARTITION_DAY_BOUNDARIES
        else ()
    )


def get_stored_date_partitions(
    table: str, stored_schema: StructType
) -> tuple[DatePartition, ...]:
    """Return the date partitions in a stored schema. They are trusted only if ``dated_source_load`` wrote the table."""
    if not {"load", "batch"} <= set(stored_schema.names):
        return ()
    return tuple(
        partition
        for partition in get_date_partitions(table)
        if all(field in stored_schema.fields for field in partition.fields())
    )


def is_empty_copy(spark: SparkSession, table_path: str) -> bool:
    """Return whether the table was loaded from a source that has had no rows so far."""
    return exists(spark, f"{table_path}/{DATED_COPY_MARKER}") and not any(
        "=" in name for name in list_entry_names(spark, table_path)
    )


def build_date_partition_filter(
    partitions: Iterable[DatePartition], boundary: DayBoundary, calendar: Calendar
) -> Column:
    """Build a pruning filter that keeps at least every row whose date under ``boundary`` is in the calendar."""
    partition = next(
        (
            candidate
            for candidate in partitions
            if candidate.clock.column == boundary.column
        ),
        None,
    )
    if partition is None:
        return F.lit(True)
    margin = timedelta(days=0 if boundary == partition.clock else 1)
    return any_of(
        F.col(partition.month).between((start - margin).replace(day=1), end + margin)
        & F.col(partition.day).between(start - margin, end + margin)
        for start, end in calendar.ranges()
    )


class MonthlyIdRanges:
    """A data-skipping index of the ranges that cover a table's ``ID_RANGE_COLUMNS`` values in each month partition.

    A line may be dated far from its order, so dates cannot identify the months that hold the lines of given orders.
    These ranges identify them without scanning the table's full history.
    """

    _MONTH = "coalesce(string(month), 'undated')"

    def __init__(self, spark: SparkSession, table_path: str):
        self._state = StateFile(spark, f"{table_path}/_monthly_ids")

    @classmethod
    def summary(
        cls, df: DataFrame, id_column: str, measures: Iterable[str]
    ) -> DataFrame:
        """Aggregate ``ids`` and summed measures per ``month``. Computed eagerly, so using the result needs no scan."""
        monthly_df = df.groupBy(F.expr(cls._MONTH).alias("month")).agg(
            key_buckets(id_column).alias("ids"), *sums(*measures)
        )
        return literal_table(df.sparkSession, monthly_df.collect(), monthly_df.schema)

    def add(self, summary_df: DataFrame, *, is_first: bool) -> None:
        """Extend the ranges with the ``summary`` of rows that are about to be published.

        If a table's first rows were not indexed, no ranges are ever recorded for it.
        """
        if not (state := self._state.load()) and not is_first:
            return
        ranges_by_month = state.get("months", {})
        for month, buckets in summary_df.select("month", "ids").collect():
            ranges_by_month[month] = merge_ranges(
                [*ranges_by_month.get(month, []), *bucket_ranges(*buckets)]
            )
        self._state.save({"months": ranges_by_month})

    def may_hold(self, ranges: Collection[tuple[int, int]]) -> Column:
        """Build a filter that prunes the months known to have no id in any of the ranges."""
        pruned_months = [
            month
            for month, month_ranges in self._state.load().get("months", {}).items()
            if not any(
                first <= high and low <= last
                for first, last in month_ranges
                for low, high in ranges
            )
        ]
        return ~F.expr(self._MONTH).isin(pruned_months)
