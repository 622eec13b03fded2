"""Last-in, first-out (LIFO) allocation of demands to earlier supplies, for groups of any size.

Allocation is inherently sequential, since each demand depends on all preceding rows. It is parallelised as follows:

1. Range-partition the rows into evenly sized slices and allocate each slice independently. Within a slice, this
   leaves each group with some open demands followed by some open supplies.
2. Aggregate each slice to one demand and one supply, and allocate those totals to get the quantity that each slice
   takes from each earlier slice.
3. Distribute each slice's incoming transfers among its open demands, which assigns them their source slices.
4. Allocate each slice's open supplies to the demands routed to it.

Every step uses the same stack-based algorithm, and no task processes more than one slice's worth of a group. Tasks
stream their rows, so they hold at most that much plus one batch in memory.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.storage import checkpoint


def allocate_lifo(
    df: DataFrame,
    group_keys: Sequence[str],
    line: Sequence[str],
    quantity: str,
    slices: int | None = None,
) -> DataFrame:
    """Allocate each demand, in order, to the remaining earlier supplies in its group, most recent first.

    ``quantity`` is an integer column: positive for a supply and negative for a demand. The ``line`` columns must
    uniquely order the rows of a group. Neither they nor ``group_keys`` may be null. The result has the group keys,
    ``demand`` and ``supply`` structs of the line columns, and a positive ``quantity``. Unmet demand has a null ``supply``.

    ``slices`` is the number of range partitions and should scale with the row count. It defaults to the number of
    shuffle partitions.
    """
    sort_keys = [*group_keys, *line]
    slice_keys = [*group_keys, "slice"]
    sliced_df = (
        df.repartitionByRange(slices, *sort_keys)
        if slices
        else df.repartitionByRange(*sort_keys)
    )
    sliced_df = sliced_df.sortWithinPartitions(*sort_keys).select(
        *group_keys,
        F.spark_partition_id().alias("slice"),
        F.struct(*line).alias("line"),
        F.col(quantity).alias("quantity"),
    )
    # Range bounds are sampled and may change on recomputation, so checkpoint the result before reusing it.
    local_df = checkpoint(_unstack(sliced_df, slice_keys, leftovers=True))
    demands_df = local_df.where("supply IS NULL").selectExpr(
        *slice_keys, "demand AS line", "-quantity AS quantity"
    )
    supplies_df = local_df.where("demand IS NULL").selectExpr(
        *slice_keys, "supply AS line", "quantity"
    )

    slice_line = F.expr("struct(slice, quantity > 0 AS is_supply) AS line")
    totals_df = (
        demands_df.union(supplies_df)
        .groupBy(*group_keys, slice_line)
        .agg(F.sum("quantity").alias("quantity"))
    )
    transfers_df = _allocate_within_groups(totals_df, group_keys).where(
        "supply IS NOT NULL"
    )

    # Nulls sort first, so a slice's incoming transfers precede its demands.
    incoming_df = transfers_df.selectExpr(
        *group_keys,
        "demand.slice",
        "struct(NULL AS own, supply.slice AS source)",
        "quantity",
    )
    unrouted_df = demands_df.selectExpr(
        *slice_keys, "struct(line AS own, -1 AS source) AS line", "quantity"
    )
    routed_df = checkpoint(
        _allocate_within_groups(unrouted_df.union(incoming_df), slice_keys)
    )
    remote_demands_df = routed_df.where("supply IS NOT NULL").selectExpr(
        *group_keys, "supply.source", "demand.own", "-quantity"
    )
    unmet_df = routed_df.where("supply IS NULL").selectExpr(
        *slice_keys, "demand.own", "NULL", "quantity"
    )

    local_matches_df = local_df.where("demand IS NOT NULL AND supply IS NOT NULL")
    return (
        local_matches_df.union(
            _allocate_within_groups(supplies_df.union(remote_demands_df), slice_keys)
        )
        .union(unmet_df)
        .drop("slice")
    )


def _allocate_within_groups(df: DataFrame, pile: Sequence[str]) -> DataFrame:
    return _unstack(df.repartition(*pile).sortWithinPartitions(*pile, "line"), pile)


def _unstack(
    ordered: DataFrame, pile: Sequence[str], *, leftovers: bool = False
) -> DataFrame:
    """Run LIFO allocation within each group of consecutive rows that share the ``pile`` key columns.

    With ``leftovers``, also return the unallocated supplies of each partition's last group, with a null ``demand``.
    """

    def iter_allocations(
        is_start: np.ndarray, remaining: np.ndarray, is_last: bool
    ) -> Iterator[tuple[int | None, int | None, int]]:
        """Yield (demand index, supply index, quantity). Supplies are pushed as ranges, so the loop visits only demands."""
        group_start = np.maximum.accumulate(
            np.where(is_start, np.arange(len(is_start)), 0)
        )
        stack, next_row = [], 0
        for demand in np.flatnonzero(remaining < 0).tolist():
            start = int(group_start[demand])
            needed = -int(remaining[demand])
            if start >= next_row:
                stack, next_row = [], start
            if next_row < demand:
                stack.append(range(next_row, demand))
            next_row = demand + 1
            while needed and stack:
                supply = stack[-1][-1]
                allocated = min(needed, int(remaining[supply]))
                needed -= allocated
                remaining[supply] -= allocated
                if not remaining[supply] and (earlier_supplies := stack.pop()[:-1]):
                    stack.append(earlier_supplies)
                if allocated:
                    yield demand, supply, allocated
            if needed:
                yield demand, None, needed
        if leftovers and is_last:
            yield from (
                (None, supply, int(remaining[supply]))
                for supply in np.flatnonzero(remaining > 0).tolist()
            )

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, is_last in _iter_complete_groups(batches, pile):
            if allocations := list(
                iter_allocations(
                    _is_group_start(table, pile),
                    table["quantity"].to_numpy().copy(),
                    is_last,
                )
            ):
                demand, supply, allocated = (
                    pa.array(column, pa.int64()) for column in zip(*allocations)
                )
                keys = table.select(pile).take(pc.coalesce(demand, supply))
                lines = table["line"]
                columns = [
                    *keys.columns,
                    lines.take(demand),
                    lines.take(supply),
                    allocated,
                ]
                yield from pa.table(
                    columns, [*pile, "demand", "supply", "quantity"]
                ).to_batches(10_000)

    schema_df = ordered.selectExpr(
        *pile, "line AS demand", "line AS supply", "bigint(quantity) AS quantity"
    )
    return ordered.mapInArrow(allocate_partition, schema_df.schema.toNullable())


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], pile: Sequence[str]
) -> Iterator[tuple[pa.Table, bool]]:
    """Yield (table, is_last) pairs without splitting a group across tables. The last table holds only the last group."""
    buffer: list[pa.Table] = []
    for rows in (pa.table(batch) for batch in batches if len(batch)):
        previous_row = buffer[-1][-1:] if buffer else rows[:1]
        group_starts = np.flatnonzero(
            _is_group_start(pa.concat_tables([previous_row, rows]), pile)[1:]
        ).tolist()
        if group_starts:
            yield pa.concat_tables([*buffer, rows[: group_starts[-1]]]), False
            buffer, rows = [], rows[group_starts[-1] :]
        buffer.append(rows)
    if buffer:
        yield pa.concat_tables(buffer), True


def _is_group_start(table: pa.Table, pile: Sequence[str]) -> np.ndarray:
    is_start = np.arange(len(table)) == 0
    for key in pile:
        is_start[1:] |= (
            pc.not_equal(table[key][1:], table[key][:-1]).to_numpy().astype(bool)
        )
    return is_start
