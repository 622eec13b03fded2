"""Distributed iterative proportional fitting (raking).

Each sweep rescales the cells of every row, then of every column, so no task needs more than one row or column
at a time. Sparse tables would take hundreds of standard sweeps, so corrections are overrelaxed, more strongly
when convergence is slow; see Thibault et al., "Overrelaxed Sinkhorn-Knopp Algorithm for Regularized Optimal
Transport" (2021).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.storage import checkpoint

SWEEPS_PER_CHECKPOINT = 5
# Within these two limits every step still improves the fit, so it converges whenever standard sweeps would.
MAX_OVERRELAXATION = 0.9
OVERRELAXED_CORRECTION_BOUNDS = (0.9, 1.1)


def fit_margins(
    cells_df: DataFrame,
    margins: Sequence[Sequence[str]],
    observed_col: str,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Add ``expected``, a product of one factor per margin whose marginal totals match those of ``observed_col``.

    Each margin is a list of key columns, and ``observed_col`` must be positive. Raises ``ArithmeticError`` if the
    largest relative correction still exceeds ``tolerance`` after ``max_sweeps``.
    """
    fitted_df = cells_df.selectExpr("*", "1D AS expected", "0D AS miss")
    overrelaxation, prev_residual = 0.0, math.inf
    for completed_sweeps in range(0, max_sweeps, SWEEPS_PER_CHECKPOINT):
        num_sweeps = min(SWEEPS_PER_CHECKPOINT, max_sweeps - completed_sweeps)
        for _ in range(num_sweeps):
            fitted_df = _sweep(
                fitted_df, cells_df.columns, margins, observed_col, overrelaxation
            )
        fitted_df = checkpoint(fitted_df)
        residual = fitted_df.selectExpr("coalesce(max(miss), 0)").first()[0]
        if residual <= tolerance:
            return fitted_df.drop("miss")
        new_overrelaxation = _next_overrelaxation(
            overrelaxation, (residual / prev_residual) ** (1 / num_sweeps)
        )
        # Convergence is temporarily slower after the overrelaxation changes, so skip the next rate estimate.
        overrelaxation, prev_residual = new_overrelaxation, (
            residual if new_overrelaxation == overrelaxation else math.inf
        )
    raise ArithmeticError(
        f"the fit of {observed_col} did not settle in {max_sweeps} sweeps"
    )


def _sweep(
    fitted_df: DataFrame,
    input_cols: Sequence[str],
    margins: Sequence[Sequence[str]],
    observed_col: str,
    overrelaxation: float,
) -> DataFrame:
    """Rescale ``expected`` to each margin in turn, recording each cell's largest relative correction in ``miss``."""
    low, high = OVERRELAXED_CORRECTION_BOUNDS
    for index, keys in enumerate(margins):
        window_sql = f"OVER (PARTITION BY {', '.join(keys)})"
        fitted_df = fitted_df.selectExpr(
            "*",
            f"sum({observed_col}) {window_sql} / sum(expected) {window_sql} AS correction",
        ).selectExpr(
            *input_cols,
            f"expected * correction * pow(least(greatest(correction, {low}D), {high}D), {overrelaxation}D) AS expected",
            f"greatest(abs(correction - 1), {'miss' if index else '0D'}) AS miss",
        )
    return fitted_df


def _next_overrelaxation(overrelaxation: float, rate: float) -> float:
    """Estimate the optimal overrelaxation by Young's formula, from the current per-sweep convergence ``rate``."""
    if not overrelaxation**0.75 < rate < 1:
        return overrelaxation
    unrelaxed_rate = (rate + overrelaxation) ** 2 / (rate * (1 + overrelaxation) ** 2)
    return min(2 / (1 + math.sqrt(max(1 - unrelaxed_rate, 0))) - 1, MAX_OVERRELAXATION)
