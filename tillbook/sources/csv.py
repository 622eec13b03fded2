"""Lossless CSV I/O: RFC 4180 quoting, preserved whitespace, and null (an empty field) distinct from ``""``."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.sinks import rebalance, build_overwrite_writer

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    header: bool = True,
    replace: bool = False,
) -> None:
    """Write ``df`` as CSV files. Unless ``replace`` is set, ``path`` must not exist yet."""
    writer = build_overwrite_writer(rebalance(df, partition_by), partition_by)
    writer.mode("overwrite" if replace else "errorifexists").options(
        header=header, **_CSV_OPTIONS
    ).csv(path)


def read_csv_text(
    spark: SparkSession, path: str, columns: Sequence[str], *, header: bool = True
) -> DataFrame:
    """Read CSV files with every column as a string."""
    # Spark reads its null marker as null even when quoted. A marker that matches no field keeps "" distinct from null.
    null_marker = uuid.uuid4().hex
    return (
        spark.read.schema(", ".join(f"{name} string" for name in columns))
        .options(header=header, multiLine=True, nullValue=null_marker, **_CSV_OPTIONS)
        .csv(path)
    )
