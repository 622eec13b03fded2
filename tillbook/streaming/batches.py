"""Helpers for running streaming queries and writing their micro-batches."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.operators.frames import cast_to_schema
from tillbook.sources.sinks import (
    list_partition_folders,
    list_partition_values,
    partition_writer,
    read_folders,
    read_table,
    rebalance,
    build_overwrite_writer,
)


def run_available_now(writer: DataStreamWriter, folder: str) -> None:
    """Process all available data and stop. The next run resumes from the checkpoint under ``folder``."""
    query = (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``run_available_now`` with a ``foreachBatch`` handler. An unfinished batch is replayed on restart."""
    run_available_now(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(handler), folder
    )


def hold_batch(
    spark: SparkSession,
    batch_df: DataFrame,
    folder: str,
    compression: str | None = None,
) -> DataFrame:
    """Stage a micro-batch as Parquet, overwriting the previous one, and return the staged copy.

    Every action on a micro-batch recomputes it in full. The staged copy supports column pruning and has a known
    size. ``compression`` defaults to the session's codec.
    """
    build_overwrite_writer(batch_df).parquet(
        f"{folder}/current_batch", compression=compression
    )
    return read_table(spark, f"{folder}/current_batch", batch_df.schema)


def get_distinct_months(df: DataFrame) -> list[date]:
    """Return the sorted distinct values of ``month``, i.e. the partitions that a batch affects."""
    return sorted(row.month for row in df.select("month").distinct().collect())


class BatchLog:
    """An append-only table partitioned by an optional ``outer`` column, then by ``month`` and ``batch``.

    Appending a batch again overwrites its partitions, so replays are idempotent. All other files are immutable, so
    consumers can read the table incrementally by file. Use a ``CompactedLog`` for state that only the job reads.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema_ddl: str, outer: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.columns = f"{schema_ddl}, month date, batch bigint"
        self.outer = outer

    def append(self, df: DataFrame) -> None:
        """Append ``df``, which must have ``month`` and ``batch`` columns."""
        partition_columns = (
            [self.outer, "month", "batch"] if self.outer else ["month", "batch"]
        )
        partition_writer(
            rebalance(cast_to_schema(df, self.columns), partition_columns),
            partition_columns,
        ).parquet(self.path)

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given months."""
        if months is None:
            return read_table(self.spark, self.path, self.columns)
        folders = [
            folder
            for parent in self._parents()
            for folder in list_partition_folders(self.spark, parent, "month", months)
        ]
        return read_folders(self.spark, self.path, folders, self.columns)

    def before(self, batch_id: int, months: Collection[date]) -> DataFrame:
        """Read the rows written before ``batch_id`` for the given months."""
        return self.read(months).where(F.col("batch") < batch_id)

    def _parents(self) -> list[str]:
        if self.outer is None:
            return [self.path]
        return [
            f"{self.path}/{self.outer}={value}"
            for value in list_partition_values(self.spark, self.path, self.outer)
        ]
