"""State storage with tiered compaction, for jobs that must accept arbitrarily late data.

A state store without a watermark would hold the full history, whereas a batch reads only the months of this log that
it affects. Without compaction, each month would have one file per batch. Instead, each month has several tiers with a
fixed number of slots. A batch writes to a free slot in the lowest tier; when that tier is full, its slots are merged
into one slot of the next tier and freed. A month written by n batches therefore has about ``SLOTS_PER_TIER * log(n)``
folders, and each row is rewritten once per tier.
"""

from collections.abc import Collection, Iterable
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import map_lookup
from tillbook.operators.frames import cast_to_schema
from tillbook.operators.key_ranges import document_number_filter
from tillbook.operators.observed import write_with_metrics
from tillbook.sources.sinks import partition_writer, read_folders, rebalance
from tillbook.sources.state import StateFile

SLOTS_PER_TIER = 4

_PARTITION_COLUMNS = ("month", "slot")


class CompactedLog:
    """An append-only log of rows with ``month`` and ``batch`` columns. Layout::

        month=<month>/slot=<n>/   data, sorted by ``sorted_by`` to enable data skipping
        _slots/                   state listing the slots in use

    Writes go only to free slots and are committed atomically, so an interruption never loses or duplicates rows.
    A freed slot keeps its stale data until it is overwritten, so always read the log through this class.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, sorted_by: str):
        self.spark = spark
        self.path = path
        self.columns = f"{columns}, month date, batch bigint"
        self.sorted_by = sorted_by
        self._state = StateFile(spark, f"{path}/_slots")

    def append(self, df: DataFrame, step: int) -> None:
        """Append the rows of one job step. Replaying the latest step replaces its previous output."""
        state = self._state.load()
        used = state.get("used", {})
        if state.get("step") == step:
            for month, slot in state["taken"].items():
                used[month].remove(slot)
            self._state.save({"used": used})
        self._merge_full_tiers(used)

        free_slots = {month: _first_free_slot(slots) for month, slots in used.items()}
        batch_months = self._write(cast_to_schema(df, self.columns), free_slots)
        written_slots = {month: free_slots.get(month, 0) for _, month in batch_months}
        for month, slot in written_slots.items():
            used.setdefault(month, []).append(slot)
        self._state.save(
            {
                "used": used,
                "step": step,
                "taken": written_slots,
                "batches": sorted(batch_months),
            }
        )

    def clear(self) -> None:
        """Mark all slots as free."""
        self._state.save({})

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the whole log, or only the given months."""
        used = self._state.load().get("used", {})
        selected_months = used if months is None else used.keys() & map(str, months)
        return self._read(
            (month, slot) for month in selected_months for slot in used[month]
        )

    def before(self, batch: int, months: Collection[date] | None = None) -> DataFrame:
        """Read the rows written before ``batch``, optionally only for the given months."""
        return self.read(months).where(
            F.col("batch") < batch if batch else F.lit(False)
        )

    def earlier_like(
        self, batch_df: DataFrame, batch: int, months: Collection[date]
    ) -> DataFrame:
        """Return the result of ``before``, prefiltered on the ``sorted_by`` values in ``batch_df``.

        Dates are matched with an IN list. Document numbers are matched by range, so extra rows may remain.
        """
        history_df = self.before(batch, months)
        keys_df = batch_df.select(self.sorted_by)
        if not batch:
            return history_df
        if keys_df.dtypes[0][1] == "string":
            return history_df.where(document_number_filter(self.sorted_by, keys_df))
        return history_df.where(
            F.col(self.sorted_by).isin([key for (key,) in keys_df.distinct().collect()])
        )

    def latest_batches(self) -> list[int]:
        """Return the sorted IDs of the batches written by the latest step."""
        return sorted({batch for batch, _ in self._state.load().get("batches", [])})

    def of(self, batch: int) -> tuple[DataFrame, list[date]]:
        """Return the rows and months of one of the ``latest_batches``.

        These rows have not been compacted yet, so Spark knows their size.
        """
        state = self._state.load()
        months = [
            month for batch_id, month in state.get("batches", []) if batch_id == batch
        ]
        df = self._read((month, state["taken"][month]) for month in months)
        return df.where(F.col("batch") == batch), [
            date.fromisoformat(month) for month in months
        ]

    def _merge_full_tiers(self, used: dict[str, list[int]]) -> None:
        """For each month whose lowest tier is full, compact the full tiers into the first free slot above them."""
        target_slots = {
            month: slot
            for month, slots in used.items()
            if (slot := _first_free_slot(slots)) >= SLOTS_PER_TIER
        }
        if not target_slots:
            return
        source_slots = {
            month: range(slot - slot % SLOTS_PER_TIER)
            for month, slot in target_slots.items()
        }
        self._write(
            self._read(
                (month, slot) for month in source_slots for slot in source_slots[month]
            ),
            target_slots,
        )
        for month, target_slot in target_slots.items():
            used[month] = [
                slot for slot in used[month] if slot not in source_slots[month]
            ] + [target_slot]
        self._state.save({"used": used})

    def _write(
        self, df: DataFrame, slot_by_month: dict[str, int]
    ) -> list[tuple[int, str]]:
        """Write each month to its slot (default 0) and return the distinct (batch, month) pairs written."""

        def write_sorted(rebalanced_df: DataFrame) -> None:
            partition_writer(
                rebalanced_df.sortWithinPartitions(*_PARTITION_COLUMNS, self.sorted_by),
                _PARTITION_COLUMNS,
            ).parquet(self.path)

        month = F.col("month").cast("string")
        with_slot_df = df.withColumn(
            "slot", F.coalesce(map_lookup(month, slot_by_month or {"": 0}), F.lit(0))
        )
        _, metrics = write_with_metrics(
            rebalance(with_slot_df, ["month"]),
            write_sorted,
            {"stored": F.collect_set(F.struct("batch", month))},
        )
        return [tuple(pair) for pair in metrics["stored"]]

    def _read(self, month_slots: Iterable[tuple[str, int]]) -> DataFrame:
        folders = sorted(
            f"{self.path}/month={month}/slot={slot}" for month, slot in month_slots
        )
        return read_folders(self.spark, self.path, folders, self.columns)


def _first_free_slot(used_slots: Collection[int]) -> int:
    return next(slot for slot in count() if slot not in used_slots)
