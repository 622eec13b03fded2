"""Detect the files of a source table that a batch job has not processed yet.

Spark's streaming file source tracks files by name only, so it misses replaced files. This module identifies a file
by name, size and modification time, and reports when a previously processed file is missing.
"""

from typing import NamedTuple

from pyspark.sql import functions as F

from tillbook.sources.sinks import read_table, build_overwrite_writer
from tillbook.sources.tables import Sources


class FileArrivals(NamedTuple):
    """The ``new_files`` since a previous listing, and the current ``listing`` version.

    ``lost`` is set if a known file was deleted or replaced, in which case all files are treated as new.
    """

    new_files: list[str]
    lost: bool
    listing: int


def detect_new_files(
    listing_version: int, sources: Sources, table: str, listings_dir: str
) -> FileArrivals:
    """Compare a table's files with a listing stored under ``listings_dir``; version 0 is the empty listing.

    The caller saves the returned version once it has processed the files. Until then, retrying with the previous
    version returns the same files.
    """

    def get_listing_path(version: int) -> str:
        return f"{listings_dir}/{table}/turn={version % 2}"

    current_df = sources.files(table)
    diff_df = current_df.withColumn("change", F.lit(1))
    if listing_version:
        previous_df = read_table(
            sources.spark, get_listing_path(listing_version), current_df.schema
        ).withColumn("change", F.lit(-1))
        diff_df = (
            diff_df.union(previous_df)
            .groupBy(*current_df.columns)
            .agg(F.sum("change").alias("change"))
        )
    changes = diff_df.where("change <> 0").select("path", "change").collect()
    if changes:
        listing_version += 1
        build_overwrite_writer(current_df.hint("rebalance")).parquet(
            get_listing_path(listing_version)
        )
    has_missing_files = any(file.change < 0 for file in changes)
    return FileArrivals(
        sorted(
            file.path
            for file in (current_df.collect() if has_missing_files else changes)
        ),
        has_missing_files,
        listing_version,
    )
