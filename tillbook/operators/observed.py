"""Collect metrics during a write, avoiding a second pass over the data."""

from collections.abc import Callable, Mapping
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation

Result = TypeVar("Result")


def write_with_metrics(
    df: DataFrame,
    write_fn: Callable[[DataFrame], Result],
    metrics: Mapping[str, Column],
) -> tuple[Result, dict[str, Any]]:
    """Call ``write_fn(df)`` and return its result along with ``metrics`` aggregated over the rows it consumed.

    Every task sends its partial aggregates to the driver, so they must be small and bounded in size. If ``write_fn``
    shuffles the rows, a retried task is counted twice.
    """
    if not metrics:
        return write_fn(df), {}
    observation = Observation()
    result = write_fn(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result, observation.get
