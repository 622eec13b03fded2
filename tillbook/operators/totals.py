"""Row numbers, subtotals and grand totals for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.frames import sums


def number_rows(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a 1-based ``row_no`` per group. Columns given by name sort ascending by code point, with nulls last."""
    order_by = [
        F.asc_nulls_last(key) if isinstance(key, str) else key for key in order_by
    ]
    return df.withColumn(
        "row_no",
        F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )


def section_and_grand_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    label_cols: Sequence[str],
    measures: Sequence[str],
    sections_df: DataFrame | None = None,
) -> DataFrame:
    """Return the numbered detail rows (``row_kind`` of ``store``) plus a ``total`` row per group, in one pass.

    ``sections_df`` lists the sections of each group that get a ``subtotal`` row, even if they are empty.
    ``row_count`` is the number of detail rows aggregated into each output row.
    """
    if "section" not in df.columns:
        df = df.withColumn("section", F.expr("string(NULL)"))
    detail_keys = [*group_keys, "section", "row_no", *label_cols]
    grouping_sets = [detail_keys, list(group_keys)]
    if sections_df is not None:
        df = df.unionByName(sections_df, allowMissingColumns=True)
        grouping_sets.append([*group_keys, "section"])
    row_kind = F.expr(
        "CASE WHEN grouping(row_no) = 0 THEN 'store' WHEN grouping(section) = 0 THEN 'subtotal'"
        " ELSE 'total' END AS row_kind"
    )
    return (
        df.withColumn("row_count", F.expr("int(row_no IS NOT NULL)"))
        .groupingSets(grouping_sets, *detail_keys)
        .agg(row_kind, *sums("row_count", *measures))
        .where("row_kind <> 'store' OR row_count > 0")
    )
