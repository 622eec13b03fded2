"""Assign documents to size-bounded shards by extendible hashing, using only Spark SQL functions.

A shard holds the documents whose hash starts with its bit prefix. A bucket over the byte limit splits on the next bit
without affecting other buckets, so as a corpus grows, documents move only out of the shards that overflowed. See
Fagin et al., "Extendible Hashing: A Fast Access Method for Dynamic Files" (1979).

The directory is computed from hashes and sizes alone. Texts are shuffled once, into their shards, with
as many tasks as shards, so the load per task depends on the byte limit rather than the corpus size.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.corpus import broadcast_if_small, flatten_packed_rows
from tillbook.storage import checkpoint

HASH_BITS = 60
# Number of split levels resolved in each pass over the overflowing buckets.
BITS_PER_PASS = 6
SHARD_BYTES = 16 << 20
# Above this many shards, each task handles several, because shuffle tracking overhead grows with the partition count.
MAX_TASKS = 1 << 17


def build_shard_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return one row per non-empty bucket, with its ``depth`` in bits, hash ``prefix`` and total ``bytes``.

    A bucket exceeds ``max_bytes`` only if all its rows have the same hash, so it cannot be split further.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    pending = checkpoint(
        docs.select(_row_hash().alias("hash"), _text_bytes().alias("bytes"))
    )
    total_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    max_depth = min((total_bytes // max_bytes).bit_length() + 2, HASH_BITS)
    leaf_buckets = []
    while True:
        buckets = checkpoint(_split_buckets(pending, min_depth, max_depth, max_bytes))
        leaf_buckets.append(
            buckets.where("NOT overflows").select("depth", "prefix", "bytes")
        )
        overflowing = buckets.where(f"overflows AND depth = {max_depth}").select(
            "prefix"
        )
        if overflowing.isEmpty():
            return reduce(DataFrame.union, leaf_buckets)
        matches_prefix = F.shiftright("hash", HASH_BITS - max_depth) == F.col("prefix")
        pending = checkpoint(
            pending.join(broadcast_if_small(overflowing), matches_prefix, "left_semi")
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + BITS_PER_PASS, HASH_BITS)


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard`` (``h`` followed by the hash prefix bits), the shard's ``depth``, and the row's ``n_bytes``.

    Each shard holds at most ``max_bytes`` of UTF-8 text, and all its rows are in one partition. An oversized
    document is not split but gets its own shard. Rows with the same id and text have the same hash; if they
    exceed a shard's limit, they go to numbered overflow shards. Null texts count as zero bytes, and null ids are
    hashed like any other value. Existing columns with these three names are overwritten, and empty input gives
    empty output.
    """
    directory = build_shard_directory(docs, max_bytes)
    min_depth, max_bucket_bytes, n_shards = directory.selectExpr(
        "coalesce(min(depth), 0)",
        "coalesce(max(bytes), 0)",
        f"greatest(sum(ceil(bytes / {max_bytes})), 1)",
    ).first()
    # Use the prefix at the minimum depth as the join key to avoid replicating entries, then filter each slot's few matches.
    entries = broadcast_if_small(
        directory.withColumn("slot", F.expr(f"shiftright(prefix, depth - {min_depth})"))
    )
    hashed = docs.select(
        F.struct("*").alias("row"),
        _row_hash().alias("hash"),
        _text_bytes().alias("n_bytes"),
    )
    hashed = hashed.withColumns(
        {
            "slot": F.shiftright("hash", HASH_BITS - min_depth),
            "lane": F.spark_partition_id(),
        }
    )
    assigned = (
        hashed.join(entries, "slot")
        .where(f"shiftright(hash, {HASH_BITS} - depth) = prefix")
        .withColumn("shard", F.expr("concat('h', lpad(bin(prefix), depth, '0'))"))
    )
    if max_bucket_bytes > max_bytes:
        is_overflow = (F.col("bytes") > max_bytes) & (F.col("bytes") > F.col("n_bytes"))
        assigned = assigned.where(~is_overflow).union(
            _assign_overflow_shards(assigned.where(is_overflow), max_bytes)
        )
    sharded = flatten_packed_rows(
        assigned.select("row", F.struct("shard", "depth", "n_bytes").alias("added"))
    )
    return sharded.repartition(min(n_shards, MAX_TASKS), "shard")


def write_shards(
    docs: DataFrame, output_path: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to ``output_path``, which must not exist yet, and return the rows read back."""
    sharded = assign_shards(docs, max_bytes)
    sharded.write.partitionBy("shard").parquet(output_path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_path)


def _row_hash() -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long"), "text"), 64 - HASH_BITS
    )


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _split_buckets(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets produced by splitting from ``min_depth`` down to at most ``max_depth``."""
    prefix_stats = df.groupBy(
        F.shiftright("hash", HASH_BITS - max_depth).alias("cell")
    ).agg(
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("least"),
        F.max("hash").alias("greatest"),
    )
    buckets = (
        prefix_stats.withColumn(
            "depth", F.expr(f"explode(sequence({min_depth}, {max_depth}))")
        )
        .groupBy(
            "depth", F.expr(f"shiftright(cell, {max_depth} - depth)").alias("prefix")
        )
        .agg(
            F.sum("bytes").alias("bytes"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )
    # A bucket exists only if its parent (the bucket combined with its sibling) had to split.
    parent_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_splits = (F.sum("bytes").over(parent_window) > max_bytes) & (
        F.min("least").over(parent_window) < F.max("greatest").over(parent_window)
    )
    return (
        buckets.withColumn("exists", (F.col("depth") == min_depth) | parent_splits)
        .where(F.col("exists"))
        .selectExpr(
            "depth",
            "prefix",
            "bytes",
            f"bytes > {max_bytes} AND least < greatest AS overflows",
        )
    )


def _assign_overflow_shards(duplicates: DataFrame, max_bytes: int) -> DataFrame:
    """Assign duplicate rows to overflow shards per input partition, so that no task has to hold all copies of a row."""
    row_index = (
        F.row_number().over(Window.partitionBy("hash", "lane").orderBy("n_bytes")) - 1
    )
    overflow_index = F.expr(
        f"earlier div greatest({max_bytes} div greatest(n_bytes, 1), 1)"
    )
    numbered = duplicates.withColumn("earlier", row_index)
    return checkpoint(
        numbered.withColumn(
            "shard", F.concat_ws("-", "shard", "lane", overflow_index)
        ).drop("earlier")
    )
