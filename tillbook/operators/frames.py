"""DataFrame helpers for aggregating, unioning and casting to a schema."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Additive measures present on every sales line. They keep their names when summed, so an aggregate
# can be rolled up further or used in place of the underlying lines.
MEASURES = ("sales", "units", "line_count")

_COLUMN_PATTERN = re.compile(r"(\w+)\s+(\w+(?:\([\d,]+\)|<\w+>)?)")


def sums(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.expr(f"sum({name}) AS {name}") for name in measures]


def sum_by(
    rows: DataFrame, keys: Sequence[str | Column], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Group by ``keys`` and sum the measures."""
    return rows.groupBy(*keys).agg(*sums(*measures))


def sum_with_invoices(
    lines_df: DataFrame, keys: Sequence[str], document_unit_places: int | None = None
) -> DataFrame:
    """Sum the measures per key and add ``invoices``, the count of distinct non-null ``doc`` values.

    Lines are pre-aggregated per document, which distributes a large store across all tasks. If
    ``document_unit_places`` is set, each document's units are rounded before the final sum.
    """
    documents_df = sum_by(lines_df, [*keys, "doc"])
    if document_unit_places is not None:
        documents_df = documents_df.withColumn(
            "units", F.round("units", document_unit_places)
        )
    return documents_df.groupBy(*keys).agg(
        *sums(*MEASURES), F.expr("count(doc) AS invoices")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def cast_to_schema(
    rows: DataFrame, schema_ddl: str, *, missing_as_null: bool = False
) -> DataFrame:
    """Select and cast the columns of a declaration such as ``"store string, sales decimal(18,2)"``."""
    fields = _COLUMN_PATTERN.findall(schema_ddl)
    missing_cols = (
        {name for name, _ in fields} - set(rows.columns) if missing_as_null else set()
    )
    return rows.selectExpr(
        *(
            f"CAST({'NULL' if name in missing_cols else name} AS {data_type}) AS {name}"
            for name, data_type in fields
        )
    )
