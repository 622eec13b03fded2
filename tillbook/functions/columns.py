"""Shared helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input gives false."""
    conditions = list(conditions)
    return reduce(or_, conditions) if conditions else F.lit(False)


def first_match(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Build a CASE WHEN that returns the label of the first true condition, in mapping order."""
    (label, condition), *rest = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``key`` in a small mapping of literals or columns. Missing keys give null."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), key)
