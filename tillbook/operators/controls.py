"""Control total reconciliation, to verify that a job neither dropped nor duplicated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import sums


class ControlTotalError(RuntimeError):
    """Raised when a job's output totals do not match its source totals."""


def check_control_totals(
    table_name: str, source_df: DataFrame, target_df: DataFrame
) -> None:
    """Raise ``ControlTotalError`` unless every source column has the same sum in both DataFrames."""
    measures = source_df.columns
    negated_df = target_df.select(*((-F.col(name)).alias(name) for name in measures))
    differences = source_df.unionByName(negated_df).agg(*sums(*measures)).first()
    if any(differences):
        raise ControlTotalError(
            f"{table_name} falls short of its source by {differences.asDict()}"
        )
