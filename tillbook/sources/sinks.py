"""Idempotent writers for result tables, and the matching readers."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillbook.operators.literals import literal_table
from tillbook.storage import exists, list_entry_names

# Spark's placeholder for a null or empty value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet table with exactly the columns in ``schema``; return an empty DataFrame if it does not exist."""
    return read_folders(spark, path, [path] if exists(spark, path) else [], schema)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    partition_column: str,
    values: Iterable,
) -> DataFrame:
    """Read the given partitions of a table without listing the files of the others."""
    return read_folders(
        spark,
        path,
        list_partition_folders(spark, path, partition_column, values),
        schema,
    )


def read_folders(
    spark: SparkSession,
    base_path: str,
    folders: Sequence[str],
    schema: str | StructType,
) -> DataFrame:
    """Read the given directories of the table at ``base_path``, including partition columns."""
    read_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    if not folders:
        return literal_table(spark, [], read_schema)
    return (
        spark.read.schema(read_schema)
        .option("basePath", base_path)
        .parquet(*folders)
        .selectExpr(*read_schema.names)
    )


def list_partition_folders(
    spark: SparkSession, path: str, partition_column: str, values: Iterable
) -> list[str]:
    """List the existing directories for the given values of a table's outermost partition column."""
    existing_values = list_partition_values(spark, path, partition_column) & {
        str(value) for value in values
    }
    return [f"{path}/{partition_column}={value}" for value in sorted(existing_values)]


def list_partition_values(
    spark: SparkSession, path: str, partition_column: str
) -> set[str]:
    """List the values of a table's outermost partition column as they appear in directory names."""
    prefix = f"{partition_column}="
    return {
        name.removeprefix(prefix)
        for name in list_entry_names(spark, path)
        if name.startswith(prefix)
    }


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored table."""
    build_overwrite_writer(
        rebalance(df, partition_by) if partition_by else df, partition_by
    ).parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def build_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Build a writer that overwrites the whole table."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def partition_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Build a dynamic overwrite writer, which replaces the partitions present in ``df`` once all are written."""
    # Skip the _SUCCESS marker: it would be written to the staging directory and deleted with it.
    options = {
        "partitionOverwriteMode": "dynamic",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    return df.write.mode("overwrite").options(**options).partitionBy(*partition_by)


def rebalance(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to get evenly sized files; large partitions are split across tasks."""
    return df.hint("rebalance", *partition_by)


def spread(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Distribute many small partitions across all cores; ``rebalance`` would coalesce them into one task."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_by
    )


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_column: str,
    values: Collection,
    file_format: str = "parquet",
) -> None:
    """Overwrite the partitions ``values`` of a summary table with ``df``, leaving other partitions unchanged.

    Dynamic overwrite replaces only partitions that receive rows, so those that receive none are truncated afterwards.
    """
    spark = df.sparkSession
    folders = list_partition_folders(spark, path, partition_column, values)
    files_before = {folder: list_entry_names(spark, folder) for folder in folders}
    output_df = spread(df, [partition_column]) if len(values) > 1 else df
    partition_writer(output_df, [partition_column]).format(file_format).save(path)
    for folder, files in files_before.items():
        if list_entry_names(spark, folder) == files:
            build_overwrite_writer(df.drop(partition_column).limit(0)).format(
                file_format
            ).save(folder)
