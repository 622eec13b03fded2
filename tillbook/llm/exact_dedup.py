"""Exact deduplication by tree-merging sorted runs of digests, using only Spark SQL functions.

Texts are scanned once and never shuffled. Each input partition is a leaf of the merge tree and sorts its digests into
one run per digest range, which keeps runs short regardless of corpus size. In each round, nodes whose ids differ only
in their lowest bits send their runs to a common parent, which merges them into one entry per distinct text. This
avoids skew: even a text with a billion copies reaches any node as only a few entries.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.skew import salted_join_by_count, shuffle_partitions
from tillbook.storage import checkpoint

# Characters ignored when comparing texts: space, and tab through carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def find_exact_duplicates(
    docs: DataFrame, bits_per_round: int = 3, run_length: int = 4_096
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared and hashed with whitespace removed. Two entries are merged only if their SHA-256, length and
    an independent checksum all match. Each duplicate group keeps the row with the most code points, breaking ties by
    smallest id. Each round merges ``2 ** bits_per_round`` runs of up to roughly ``run_length`` entries.

    Null text is treated as empty, and null ids sort last in ties. Fully identical rows all count toward
    ``group_size``, but at most one is ``kept``. Texts are never truncated, other columns are ignored, and empty input
    produces an empty result.
    """
    if bits_per_round < 1 or run_length < 1:
        raise ValueError("bits_per_round and run_length must be positive")
    digests = checkpoint(_compute_digests(docs))
    row_count, max_leaf_id = digests.selectExpr(
        "count(*)", "coalesce(max(node), 0)"
    ).first()
    num_ranges = max(
        math.ceil(row_count / run_length), 4 * shuffle_partitions(docs.sparkSession)
    )

    runs = _build_leaf_runs(digests, num_ranges)
    for _ in range(math.ceil(max_leaf_id.bit_length() / bits_per_round)):
        runs = _merge_sibling_runs(runs, bits_per_round)

    # Use inline_outer: with inline, Catalyst adds a filter for empty runs that recomputes the merge for each entry.
    duplicate_groups = checkpoint(
        runs.selectExpr("inline_outer(run)").where("copies > 1")
    )
    return salted_join_by_count(
        digests, duplicate_groups, "digest", "copies", spread_by="claim", how="left"
    ).selectExpr(
        "claim.doc_id AS doc_id",
        "coalesce(best, claim).doc_id AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "coalesce(best, claim).row = claim.row AS kept",
        "lower(hex(digest.sha256)) AS text_sha256",
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Return each row's leaf ``node``, ``digest`` and sort key (``claim``). The lowest key in a group is kept."""
    texts = docs.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "coalesce(text, '') AS text"
    )
    normalized_text = F.col("text")
    for character in WHITESPACE:
        normalized_text = F.replace(normalized_text, F.lit(character))
    return texts.select(
        "doc_id", F.length("text").alias("length"), normalized_text.alias("bare")
    ).selectExpr(
        "spark_partition_id() AS node",
        "struct(unhex(sha2(bare, 256)) AS sha256, octet_length(bare) AS size, xxhash64(bare) AS checksum) AS digest",
        "struct(-length AS shortness, doc_id IS NULL AS no_id, doc_id, monotonically_increasing_id() AS row) AS claim",
    )


def _build_leaf_runs(digests: DataFrame, num_ranges: int) -> DataFrame:
    entries = digests.groupBy("node", "digest").agg(
        F.min("claim").alias("best"), F.count("*").alias("copies")
    )
    digest_prefix = F.conv(F.hex(F.substring("digest.sha256", 1, 4)), 16, 10).cast(
        "long"
    )
    digest_range = F.shiftright(digest_prefix * num_ranges, 32).alias("digest_range")
    run = F.sort_array(F.collect_list(F.struct("digest", "best", "copies")))
    return entries.groupBy("node", digest_range).agg(run.alias("run"))


def _merge_sibling_runs(runs: DataFrame, bits_per_round: int) -> DataFrame:
    """Merge the runs of sibling nodes. Sorting makes equal digests adjacent, with the row to keep first."""
    # Spark sorts arrays of structs with TimSort, which detects and merges the presorted runs in its input.
    merged = runs.groupBy(
        F.shiftright("node", bits_per_round).alias("node"), "digest_range"
    ).agg(F.sort_array(F.flatten(F.collect_list("run"))).alias("merged"))
    bounds = "filter(sequence(0, size(merged)), i -> NOT (get(merged, i).digest <=> get(merged, i - 1).digest))"
    run = """
        transform(slice(bounds, 1, size(bounds) - 1), (head, n) -> struct(
            merged[head].digest AS digest,
            merged[head].best AS best,
            aggregate(slice(merged, head + 1, bounds[n + 1] - head), 0L, (sum, entry) -> sum + entry.copies) AS copies
        ))"""
    return merged.withColumn("bounds", F.expr(bounds)).select(
        "node", "digest_range", F.expr(run).alias("run")
    )
