"""Access to the source tables in one folder."""

from collections.abc import Callable, Collection, Sequence
from copy import copy
from threading import RLock
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillbook.operators.key_ranges import (
    bucket_ranges,
    in_ranges,
    key_buckets,
    key_ranges,
    key_range_filter,
)
from tillbook.operators.literals import literal_table
from tillbook.operators.observed import write_with_metrics
from tillbook.operators.skew import hot_keys, hot_values_agg, get_task_count
from tillbook.plans.calendar import Calendar
from tillbook.sources.dated import (
    ID_RANGE_COLUMNS,
    DayBoundary,
    MonthlyIdRanges,
    DatePartition,
    is_empty_copy,
    build_date_partition_filter,
    get_stored_date_partitions,
)
from tillbook.sources.frontier import LoadWatermark
from tillbook.sources.schemas import FOREIGN_KEYS, SCHEMAS, ForeignKey, check_schema
from tillbook.storage import checkpoint, is_folder

# Maps a table to its join key and the table that can be prefiltered on that key's values.
_SEMI_JOIN_FILTERS = {
    "pos_order": ("id", "pos_order_line"),
    "pos_order_line": ("order_id", "pos_order"),
    "journal_entry": ("created_by", "ledger_document"),
}
# Size of the hot-key sketch that each task of a slice sends to the driver: about 12 KB per column.
SLICE_SKETCH_COUNTERS = 768
# Cap the micro-batch size so that a stream still commits progress during a backfill.
MAX_BATCH_BYTES = 1 << 40


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that limits micro-batches by file count if given, otherwise by size."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


class _TableSlice(NamedTuple):
    """Rows that replace a table in a view, the number of view transforms already applied, and their ID ranges."""

    rows: DataFrame
    applied: int = 0
    id_ranges: list[tuple[int, int]] | None = None


class Sources:
    """The source tables under ``folder``, each stored as a Parquet file or folder named ``<table>.parquet``.

    Each table is listed and validated against its declared schema once, on first use, so everything built from
    one instance and its views sees the same files. Instances are thread-safe. If the folder was written by
    ``dated_source_load``, ``during`` prunes the months and dates that a job does not need.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tasks: int | None = None
        self._folder = str(folder).rstrip("/")
        self._changes: tuple[Callable[[str, DataFrame], DataFrame], ...] = ()
        self._stored: dict[str, tuple[DataFrame, tuple[DatePartition, ...]]] = {}
        self._locks = {table: RLock() for table in SCHEMAS}
        self._slices: dict[str, _TableSlice] = {}
        self._hot_keys: dict[str, dict[str, list]] = {table: {} for table in SCHEMAS}
        self._sketched_share = 1.0
        self._frontiers: dict[str, LoadWatermark] = {}

    def __getitem__(self, table: str) -> DataFrame:
        df, applied_count, _ = self._slices.get(table) or _TableSlice(
            self._read(table)[0]
        )
        for transform in self._changes[applied_count:]:
            df = transform(table, df)
        return df.select(*SCHEMAS[table].names) if self._dates(table) else df

    def files(self, table: str) -> DataFrame:
        """List the ``path``, ``length`` and ``modified`` time of the table's files without opening them."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._path(table))
        )
        # Spark would otherwise size the partitions as if the file contents were being read.
        files_df = files_df.coalesce(self.spark.sparkContext.defaultParallelism)
        return files_df.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified"
        )

    def in_files(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read the given subset of the table's ``files``."""
        self._read(table)
        if not paths:
            return literal_table(self.spark, [], SCHEMAS[table])
        reader = self.spark.read.schema(SCHEMAS[table])
        if is_folder(self.spark, self._path(table)):
            reader = reader.option("basePath", self._path(table))
        return reader.parquet(*paths).select(*SCHEMAS[table].names)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the stored table as a file stream, oldest file first."""
        self._checked_schema(table)
        reader = build_file_stream_reader(self.spark, files_per_batch).schema(
            SCHEMAS[table]
        )
        if is_folder(self.spark, self._path(table)):
            return reader.parquet(self._path(table))
        # The file stream source rejects a path to a single file but accepts a glob that matches it.
        return reader.parquet(f"{self._folder}/{{{table}.parquet}}")

    def view(self, transform: Callable[[str, DataFrame], DataFrame]) -> Self:
        """Return a view of these sources that applies ``transform(table_name, df)`` to every table."""
        new_view = copy(self)
        new_view._changes = (*self._changes, transform)
        return new_view

    def where(self, table: str, condition: Column) -> Self:
        """Return a view with ``table`` filtered by ``condition``."""
        return self.view(lambda name, df: df.where(condition) if name == table else df)

    def sized_for(self, *tables: str) -> Self:
        """Return a view whose join parallelism (``tasks``) scales with the largest of ``tables``, counted eagerly.

        Use it for jobs that carry the full line-level history from one shuffle to the next.
        """
        new_view = self.with_own_hot_keys()
        new_view.tasks = get_task_count(
            self.spark, max(self[table].count() for table in tables)
        )
        return new_view

    def with_own_hot_keys(self, share: float = 1.0) -> Self:
        """Return a view with a fresh hot-key cache, shared with derived views. ``share`` is the sampling fraction."""
        new_view = copy(self)
        new_view._hot_keys, new_view._sketched_share = {
            table: {} for table in SCHEMAS
        }, share
        return new_view

    def with_hot_keys(self, table: str, hot_keys_by_column: dict[str, list]) -> Self:
        """Return a view that uses precomputed hot keys for the table's foreign keys instead of sketching them."""
        new_view = copy(self)
        new_view._hot_keys = self._hot_keys | {table: hot_keys_by_column}
        return new_view

    def near_days(self, table: str, clock: DayBoundary, calendar: Calendar) -> Column:
        """Return a predicate that keeps all rows on the calendar's days and prunes what the table layout allows."""
        return build_date_partition_filter(self._dates(table), clock, calendar)

    def during(self, table: str, clock: DayBoundary, calendar: Calendar) -> Self:
        """Return a view with ``table`` filtered by ``near_days``. Rows from other days may remain."""
        return self.where(table, self.near_days(table, clock, calendar))

    def narrowed(self, table: str, column: str, keys_df: DataFrame) -> Self:
        """Return a view with ``table`` prefiltered to rows whose ``column`` is in ``keys_df``.

        A few other rows may remain. Use it before joining a short period to the full history. It scans ``keys_df``
        once, eagerly.
        """
        return self.where(table, key_range_filter(column, keys_df))

    def sliced(
        self,
        table: str,
        unused_columns: Collection[str] = (),
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Self:
        """Checkpoint ``table`` as this view exposes it, and return a view that reads from that slice.

        The same job collects the slice's hot keys and ID ranges, so planning its joins needs no extra scan. The
        ``unused_columns`` are set to null. ``keep`` selects the rows to store when that requires a join rather than a
        filter. A table that is already sliced is left unchanged.
        """
        if self.is_sliced(table):
            return self
        select_exprs = (
            (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                if field.name in unused_columns
                else field.name
            )
            for field in SCHEMAS[table]
        )
        df = self[table].selectExpr(
            *select_exprs, "struct(_metadata.row_index) AS _metadata"
        )
        fk_columns = [
            fk.column
            for fk in FOREIGN_KEYS
            if fk.table == table and fk.column not in unused_columns
        ]
        metric_exprs = {
            column: hot_values_agg(self.spark, column, SLICE_SKETCH_COUNTERS)
            for column in fk_columns
        }
        if table in _SEMI_JOIN_FILTERS:
            metric_exprs["ids"] = key_buckets(_SEMI_JOIN_FILTERS[table][0])
        slice_df, metrics = write_with_metrics(
            keep(df) if keep else df, checkpoint, metric_exprs
        )
        new_view = self.with_rows(
            table,
            slice_df,
            bucket_ranges(*metrics.pop("ids")) if "ids" in metrics else None,
        )
        new_view._hot_keys[table] |= metrics
        return new_view

    def with_rows(
        self, table: str, df: DataFrame, id_ranges: list[tuple[int, int]] | None = None
    ) -> Self:
        """Return a view that uses ``df`` as the table's slice. ``df`` must have its own ``_metadata.row_index``."""
        new_view = copy(self)
        new_view._slices = self._slices | {
            table: _TableSlice(df, len(self._changes), id_ranges)
        }
        new_view._hot_keys = self._hot_keys | {table: {}}
        return new_view

    def joins_to(self, table: str) -> Column:
        """Return a semi-join prefilter: lines for orders, orders for lines, or ledger documents for journal entries.

        It keeps every row that ``table`` joins to, plus a few false positives, and in a date-partitioned layout prunes
        months without matches. A slice needs no extra scan; otherwise the table's IDs are scanned once, eagerly.
        """
        target_table = _SEMI_JOIN_FILTERS[table][1]
        ranges = self.id_ranges(table)
        id_filter = in_ranges(ID_RANGE_COLUMNS[target_table], ranges)
        return (
            id_filter
            & MonthlyIdRanges(self.spark, self._path(target_table)).may_hold(ranges)
            if self._dates(target_table)
            else id_filter
        )

    def id_ranges(self, table: str) -> list[tuple[int, int]]:
        """Return the inclusive ID ranges that ``joins_to`` filters on."""
        if (
            not self.is_sliced(table)
            or (ranges := self._slices[table].id_ranges) is None
        ):
            ranges = key_ranges(self[table].select(_SEMI_JOIN_FILTERS[table][0]))
        return ranges

    def is_sliced(self, table: str) -> bool:
        """Return whether this view reads the table from a materialized slice."""
        return table in self._slices

    def hot_keys(self, link: ForeignKey) -> list:
        """Return the skewed values of a foreign key column, which a join needs to salt.

        All foreign keys of a table or slice are sketched in one pass, and its views share the cached result.
        """
        with self._locks[link.table]:
            if not (cached_keys := self._hot_keys[link.table]):
                columns = [fk.column for fk in FOREIGN_KEYS if fk.table == link.table]
                df = self[link.table].select(*columns)
                fraction = self._sketched_share
                cached_keys |= hot_keys(
                    df.sample(fraction, seed=0) if fraction < 1 else df,
                    *columns,
                    tasks=self.tasks,
                )
        return cached_keys[link.column]

    def frontier(self, table: str) -> LoadWatermark:
        """Return the load watermark of the full stored table. It is computed once and cached."""
        with self._locks[table]:
            if table not in self._frontiers:
                self._frontiers[table] = LoadWatermark.of(
                    self._read(table)[0], key=SCHEMAS[table].names[0]
                )
        return self._frontiers[table]

    def _dates(self, table: str) -> tuple[DatePartition, ...]:
        return () if self.is_sliced(table) else self._read(table)[1]

    def _read(self, table: str) -> tuple[DataFrame, tuple[DatePartition, ...]]:
        with self._locks[table]:
            if table not in self._stored:
                partitions = get_stored_date_partitions(
                    table, self._checked_schema(table)
                )
                schema = StructType(
                    [
                        *SCHEMAS[table],
                        *(
                            field
                            for partition in partitions
                            for field in partition.fields()
                        ),
                    ]
                )
                self._stored[table] = (
                    self.spark.read.schema(schema).parquet(self._path(table)),
                    partitions,
                )
        return self._stored[table]

    def _path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"

    def _checked_schema(self, table: str) -> StructType:
        if is_empty_copy(self.spark, self._path(table)):
            return SCHEMAS[table]
        stored_schema = self.spark.read.parquet(self._path(table)).schema
        check_schema(table, stored_schema)
        return stored_schema
