"""Manually maintained store lookup tables, whose columns are identified by position rather than name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import map_lookup
from tillbook.rules import LOOKUP_CODE_COLUMNS
from tillbook.sources.csv import read_csv_text, write_csv
from tillbook.sources.tables import Sources

POSITIONAL_COLUMNS = ("col0", "col1", "col2")
NAME_COLUMN = "col1"


def get_lookup_rows(sources: Sources, country: str, code_column: str) -> DataFrame:
    """Return a country's lookup as ``code`` and ``store``, including duplicates."""
    lookup_df = sources["business_units"].where(F.col("country") == country)
    return lookup_df.selectExpr(f"{code_column} AS code", f"{NAME_COLUMN} AS store")


def get_unique_store_names(
    sources: Sources, country: str, code_column: str
) -> DataFrame:
    """Deduplicate the lookup by ``code``, keeping the minimum ``store`` name, so that joins never fan out sales rows."""
    return (
        get_lookup_rows(sources, country, code_column)
        .groupBy("code")
        .agg(F.expr("min(store) AS store"))
    )


def write_lookup_files(business_units_df: DataFrame, path: str) -> None:
    """Write the lookups to a new directory for manual editing, as headerless CSV partitioned by country."""
    write_csv(
        business_units_df.select(*POSITIONAL_COLUMNS, "country"),
        path,
        ["country"],
        header=False,
    )


def read_lookup_files(spark: SparkSession, path: str) -> DataFrame:
    """Load lookup files by position as ``country``, ``code`` and ``store``. Empty fields are null.

    All columns are read as strings, so code ``01`` stays distinct from ``1``. Rows without a code and
    countries without a known layout are dropped.
    """
    code = map_lookup(
        "country",
        {country: F.col(column) for country, column in LOOKUP_CODE_COLUMNS.items()},
    )
    # Files saved from a spreadsheet have CRLF line endings, which leave a trailing CR on the last field.
    last_field = F.regexp_replace(POSITIONAL_COLUMNS[-1], r"\r\z", "")
    return (
        read_csv_text(spark, path, [*POSITIONAL_COLUMNS, "country"], header=False)
        .withColumn(POSITIONAL_COLUMNS[-1], last_field)
        .withColumn("code", code)
        .selectExpr(
            "country", "nullif(code, '') AS code", f"nullif({NAME_COLUMN}, '') AS store"
        )
        .where("code IS NOT NULL")
    )
