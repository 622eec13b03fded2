"""Ordered window calculations for groups that are too large for one task.

A window function sorts each group in a single task. These operators instead range-partition the rows
into evenly sized slices and process each slice independently. A summary table with one row per group
and slice supplies the values needed from other slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.storage import checkpoint


def with_running_total(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], value_col: str
) -> DataFrame:
    """Add each row's 1-based ``position``, and the ``running_total`` and ``group_total`` of ``value_col``.

    ``order_by`` must have no ties, and ``group_col`` must not be null.
    """
    sliced_df = _range_partition(df, group_col, order_by)
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy(group_col, "slice")
        .agg(F.count("*").alias("slice_rows"), F.sum(value_col).alias("slice_total"))
        .select(
            group_col,
            "slice",
            F.coalesce(F.sum("slice_rows").over(preceding_window), F.lit(0)).alias(
                "rows_before"
            ),
            F.coalesce(F.sum("slice_total").over(preceding_window), F.lit(0)).alias(
                "total_before"
            ),
            F.sum("slice_total")
            .over(Window.partitionBy(group_col))
            .alias("group_total"),
        )
    )
    slice_window = (
        Window.partitionBy(group_col, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.join(offsets_df, [group_col, "slice"])
        .withColumns(
            {
                "position": F.col("rows_before") + F.row_number().over(slice_window),
                "running_total": F.col("total_before")
                + F.sum(value_col).over(slice_window),
            }
        )
        .drop("slice", "rows_before", "total_before")
    )


def with_next_row(
    df: DataFrame, group_col: str, order_col: str, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``next``, a struct of ``order_col`` and ``value_cols`` from the group's next row (null for the last row).

    ``order_col`` must be unique within a group, and neither it nor ``group_col`` may be null.
    """
    sliced_df = _range_partition(df, group_col, [order_col])
    row_struct = F.struct(order_col, *value_cols)
    next_slice_df = (
        sliced_df.groupBy(group_col, "slice")
        .agg(F.min(row_struct).alias("head"))
        .select(
            group_col,
            "slice",
            F.lead("head")
            .over(Window.partitionBy(group_col).orderBy("slice"))
            .alias("head"),
        )
    )
    slice_window = Window.partitionBy(group_col, "slice").orderBy(order_col)
    return (
        sliced_df.join(next_slice_df, [group_col, "slice"])
        .withColumn("next", F.coalesce(F.lead(row_struct).over(slice_window), "head"))
        .drop("slice", "head")
    )


def _range_partition(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column]
) -> DataFrame:
    # Range bounds are sampled, so checkpoint to keep slice assignments stable when the result is read twice.
    return checkpoint(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
