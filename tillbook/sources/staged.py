"""A Parquet table that applies each change exactly once, even if a job is interrupted."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import cast_to_schema
from tillbook.sources.sinks import (
    partition_writer,
    read_partitions,
    read_table,
    spread,
    build_overwrite_writer,
)
from tillbook.storage import exists, list_entry_names, touch

_STAGED_MARKER_PREFIX = "_holds-"


class StagedTable:
    """A summary table whose partitions are overwritten by changes with unique ids::

        current/<partition>=<value>/   the table data
        staged/                        the rows of the latest change
        applied/<change_id>            an empty marker file for each committed change

    Overwriting directories is not atomic, and a change is often computed from the rows it replaces.
    Each change is therefore written in full to ``staged`` first. From then on it can be committed without
    recomputation and is already visible to ``read``. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, partition: str):
        self.spark = spark
        self.columns = columns
        self.partition = partition
        self._current = f"{path}/current"
        self._staged = f"{path}/staged"
        self._applied = f"{path}/applied"

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table or the given partitions. A partition never reflects a partially applied change."""
        if partitions is None:
            current_df = read_table(self.spark, self._current, self.columns)
        else:
            current_df = read_partitions(
                self.spark, self._current, self.columns, self.partition, partitions
            )
        if self._unfinished_change() is None:
            return current_df
        staged_df = read_table(self.spark, self._staged, self.columns)
        if partitions is not None:
            staged_df = staged_df.where(staged_df[self.partition].isin(*partitions))
        return staged_df.unionByName(
            current_df.join(staged_df, self.partition, "left_anti")
        )

    def needs(self, change_id: str) -> bool:
        """Return whether the change has yet to be applied. Any interrupted change is committed first."""
        self._recover()
        return not exists(self.spark, f"{self._applied}/{change_id}")

    def changes(self) -> set[str]:
        """Return the ids of all applied changes. Any interrupted change is committed first."""
        self._recover()
        return list_entry_names(self.spark, self._applied)

    def replace(self, change_id: str, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, unless this change was already applied."""
        if self.needs(change_id):
            build_overwrite_writer(cast_to_schema(df, self.columns)).parquet(
                self._staged
            )
            touch(self.spark, f"{self._staged}/{_STAGED_MARKER_PREFIX}{change_id}")
            self._finish(change_id)

    def _recover(self) -> None:
        if pending_change_id := self._unfinished_change():
            self._finish(pending_change_id)

    def _unfinished_change(self) -> str | None:
        for name in list_entry_names(self.spark, self._staged):
            change_id = name.removeprefix(_STAGED_MARKER_PREFIX)
            if change_id != name and not exists(
                self.spark, f"{self._applied}/{change_id}"
            ):
                return change_id
        return None

    def _finish(self, change_id: str) -> None:
        staged_df = spread(
            read_table(self.spark, self._staged, self.columns), [self.partition]
        )
        partition_writer(staged_df, [self.partition]).parquet(self._current)
        touch(self.spark, f"{self._applied}/{change_id}")
