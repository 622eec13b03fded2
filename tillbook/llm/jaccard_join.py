"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

1. Rows with the same shingle set are collapsed into one node, so exact duplicates are never compared.
2. Nodes whose MinHash signatures match in a band share an LSH bucket and become candidate pairs.
3. Nodes with candidates are partitioned into bounded-size blocks, co-locating neighbours. A tile pairs a block with
   itself or another block, and contains only the nodes with a candidate in that pairing. This splits a cluster of
   any size into many small tasks, and pairs exist only within a task, never as DataFrame rows.
4. Each tile prunes its candidates using only signatures, by their posterior probability of reaching the threshold.
5. Shingles are fetched only for nodes with remaining candidates, and each tile verifies those pairs exactly. It
   emits each node's link count and local connected component, from which the clusters are derived. Shingle sets are
   delta-encoded: a block's common shingles are sent to a tile once, and each node carries only its difference.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_binary_array,
    splitmix64,
    lengths_to_offsets,
    to_bytes_and_offsets,
    iter_text_chunks,
    count_unique,
)
from tillbook.llm.corpus import broadcast_if_small, document_key, apply_text_udf
from tillbook.llm.minhash import (
    SimilarityConfig,
    jaccard_similarity,
    prune_candidates,
    has_matching_band,
    build_shingle_sets,
    compute_signatures,
)
from tillbook.operators.components import connected_components
from tillbook.operators.skew import salted_join_by_count
from tillbook.storage import checkpoint

NODES_PER_BLOCK = 256
# A node with more shingles than this occupies multiple slots in its block.
SHINGLES_PER_SIGNATURE_SLOT = 2_048
# Pack roughly this many small neighbourhoods into each block to amortise the per-tile Python UDF overhead.
NEIGHBOURHOODS_PER_BLOCK = 16


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and a ``kept`` flag for every input row.

    Two rows are linked if the Jaccard similarity of their full-text shingle sets reaches the threshold. ``n_links``
    counts the other rows a row is linked to, including exact duplicates. A cluster is a connected component of linked
    rows. Its ``class_id`` is its smallest document id, and that document's row is the one kept.

    A text shorter than a shingle counts as one shingle. Texts without words match only identical texts, and null text
    is treated as empty. Null ids sort last. Repeated rows count as duplicates, so at most one of them is kept. Other
    columns are ignored, and empty input yields empty output.
    """
    return _find_duplicate_clusters(docs, similarity, block_nodes).select(
        "key.doc_id", "class_id", "n_links", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return the one row per cluster that ``find_near_duplicates`` keeps, with its columns unchanged."""
    duplicates = _find_duplicate_clusters(docs, similarity, block_nodes).where(
        "n_links > 0"
    )
    keep_flags = duplicates.groupBy("key").agg(
        F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay")
    )
    keys_to_drop = broadcast_if_small(keep_flags.where("NOT all_stay").drop("all_stay"))
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    deduplicated = keyed_docs.join(keys_to_drop, "key", "left_anti")
    # Rows with the same id and text share a join key, so the anti join drops them all. Restore the one to keep.
    if not (keys_to_restore := keys_to_drop.where("one_stays")).isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(keys_to_restore, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    sketch = apply_text_udf(
        "text",
        partial(_compute_signatures, similarity),
        "struct<digest: binary, size: long, signature: binary>",
    )
    keyed_docs = docs.select(document_key().alias("key"), F.col("text").cast("string"))
    # The row with the smallest sort key (``claim``) represents its exact duplicates, and later its cluster.
    sort_key = F.expr(
        "struct(key.doc_id IS NULL AS no_id, key, monotonically_increasing_id() AS row)"
    )
    sketches = checkpoint(
        keyed_docs.select("key", sketch.alias("sketch")).select(
            sort_key.alias("claim"), "sketch.*"
        )
    )
    nodes = checkpoint(
        sketches.groupBy("digest").agg(
            F.min("claim").alias("claim"),
            F.min("claim")["row"].alias("node"),
            F.count("*").alias("copies"),
            F.first("size").alias("size"),
            F.first("signature").alias("signature"),
        )
    )

    bucket_members = _get_bucket_members(nodes, similarity)
    node_anchors = bucket_members.groupBy("node").agg(F.min("anchor").alias("anchor"))
    node_anchors = checkpoint(node_anchors.join(nodes.select("node", "size"), "node"))

    tile_nodes = _assign_tiles(
        bucket_members, _assign_blocks(node_anchors, block_nodes)
    ).join(nodes.select("node", "signature"), "node")
    candidates = _group_by_tile(tile_nodes).applyInArrow(
        _make_tile_pruner(similarity),
        "low long, high long, block long, node long, partners binary",
    )
    links = checkpoint(
        _verify_candidates(checkpoint(candidates), nodes, keyed_docs, similarity)
    )

    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(nodes.select("node", "claim"), "node")
    )
    linked_nodes = checkpoint(
        linked_nodes.join(connected_components(links, "node", "root"), "node")
    )
    representatives = checkpoint(
        linked_nodes.groupBy("component").agg(
            F.min("claim").alias("winner"), F.count("*").alias("nodes")
        )
    )
    linked_nodes = salted_join_by_count(
        linked_nodes.drop("claim"), representatives, "component", "nodes", "node"
    )
    node_clusters = nodes.join(linked_nodes, "node", "left").selectExpr(
        "digest",
        "copies",
        "coalesce(winner, claim) AS winner",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    node_clusters = checkpoint(node_clusters.where("n_links > 0"))
    return salted_join_by_count(
        sketches.select("digest", "claim"),
        node_clusters,
        "digest",
        "copies",
        "claim",
        "left",
    ).selectExpr(
        "claim.key AS key",
        "coalesce(winner, claim).key.doc_id AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(winner, claim).row = claim.row AS kept",
    )


def _get_bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a row per ``node`` and shared LSH ``bucket``, with the bucket's smallest node id as ``anchor``."""
    band_bytes = 2 * similarity.band_width
    node_bands = nodes.selectExpr(
        "node", "signature", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    )
    node_bands = node_bands.selectExpr(
        "node",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    buckets = node_bands.groupBy("bucket").agg(
        F.min("node").alias("anchor"), F.count("*").alias("members")
    )
    return checkpoint(
        salted_join_by_count(
            node_bands,
            checkpoint(buckets.where("members > 1")),
            "bucket",
            "members",
            "node",
        )
    )


def _assign_tiles(bucket_members: DataFrame, node_blocks: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``block`` once per tile (``low``, ``high``) in which it has a candidate."""
    bucket_members = checkpoint(
        bucket_members.select("bucket", "node").join(node_blocks, "node")
    )
    bucket_blocks = bucket_members.groupBy("bucket").agg(
        F.collect_set("block").alias("met"), F.count("*").alias("members")
    )
    candidate_blocks = salted_join_by_count(
        bucket_members, checkpoint(bucket_blocks), "bucket", "members", "node"
    )
    # Most of a node's buckets contain the same blocks, so deduplicate them before exploding.
    distinct_blocks = candidate_blocks.groupBy("node", "block").agg(
        F.array_distinct(F.flatten(F.collect_set("met"))).alias("met")
    )
    tiles = distinct_blocks.withColumn("met", F.explode("met"))
    return tiles.selectExpr(
        "least(block, met) AS low", "greatest(block, met) AS high", "block", "node"
    )


def _group_by_tile(tile_nodes: DataFrame) -> GroupedData:
    """Group rows by tile. Tile sizes are skewed, so range partitioning is used to balance tasks by row count."""
    return tile_nodes.repartitionByRange("low", "high").groupBy("low", "high")


def _assign_blocks(node_anchors: DataFrame, block_nodes: int) -> DataFrame:
    """Assign each node to a block, co-locating a neighbourhood (nodes with the same ``anchor``) if it fits."""
    slot_count = F.sum(F.ceil(F.col("size") / SHINGLES_PER_SIGNATURE_SLOT)).alias(
        "places"
    )
    neighbourhoods = checkpoint(node_anchors.groupBy("anchor").agg(slot_count))
    n_shared_blocks = neighbourhoods.count() // NEIGHBOURHOODS_PER_BLOCK + 1
    can_share_block = f"places * {NEIGHBOURHOODS_PER_BLOCK} <= {block_nodes}"
    shared_block_id = f"pmod(xxhash64(anchor), {n_shared_blocks})"
    dedicated_block_id = (
        f"xxhash64(anchor, pmod(xxhash64(node), ceil(places / {block_nodes})))"
    )
    return salted_join_by_count(
        node_anchors, neighbourhoods, "anchor", "places", "node"
    ).selectExpr(
        "node",
        f"if({can_share_block}, {shared_block_id}, {dedicated_block_id}) AS block",
    )


def _verify_candidates(
    candidates: DataFrame,
    nodes: DataFrame,
    keyed_docs: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Verify pairs exactly and return, per tile and linked ``node``, its ``links`` count and component ``root``."""
    candidate_nodes = nodes.join(candidates.select("node", "block").distinct(), "node")

    def encode(block: pa.Table) -> pa.Table:
        return _delta_encode_block(block, similarity.shingle_words)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, similarity.threshold)

    texts = keyed_docs.join(
        broadcast_if_small(
            candidate_nodes.select("claim.key", "block", "node", "copies")
        ),
        "key",
    )
    blocks = texts.drop("key").dropDuplicates(["node"]).groupBy("block")
    encoded_sets = checkpoint(
        blocks.applyInArrow(
            encode, "block long, node long, copies long, shingles binary"
        )
    )
    tile_nodes = candidates.join(encoded_sets.drop("block"), "node")
    common_shingles = (
        candidates.select("low", "high", "block")
        .distinct()
        .join(encoded_sets.where("node IS NULL"), "block")
    )
    tiles = _group_by_tile(
        tile_nodes.unionByName(common_shingles, allowMissingColumns=True)
    )
    return tiles.applyInArrow(verify, "node long, links long, root long")


def _delta_encode_block(block: pa.Table, shingle_words: int) -> pa.Table:
    """Encode each shingle set as its symmetric difference from the shingles found in most of the block's texts.

    The common shingles are appended as an extra row with a null ``node``.
    """
    shingled_chunks = (
        build_shingle_sets(chunk, shingle_words)
        for chunk in iter_text_chunks(block["text"])
    )
    shingle_sets = [
        shingle_set
        for shingles, offsets in shingled_chunks
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    shingles, doc_freqs = count_unique(np.concatenate(shingle_sets))
    common_shingles = shingles[2 * doc_freqs > len(shingle_sets)]
    encoded = [
        *(
            np.setxor1d(shingle_set, common_shingles, assume_unique=True).tobytes()
            for shingle_set in shingle_sets
        ),
        common_shingles.tobytes(),
    ]
    rows = pa.concat_tables(
        [block.drop_columns("text"), block.select(["block"])[:1]],
        promote_options="default",
    )
    return rows.append_column("shingles", pa.array(encoded, pa.binary()))


def _compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Return the 128-bit digest, size and MinHash signature of each text's shingle set."""
    shingles, offsets = build_shingle_sets(texts, similarity.shingle_words)
    digests = np.column_stack(
        [
            np.add.reduceat(hashes, offsets[:-1])
            for hashes in (shingles, splitmix64(shingles))
        ]
    )
    n_hashes = similarity.bands * similarity.band_width
    row_offsets = np.arange(len(texts) + 1)
    signatures = to_binary_array(
        compute_signatures(shingles, offsets, n_hashes), row_offsets * n_hashes
    )
    fields = [to_binary_array(digests, row_offsets * 2), np.diff(offsets), signatures]
    return pa.StructArray.from_arrays(fields, ["digest", "size", "signature"])


def _split_tile(tile: pa.Table) -> tuple[pa.Table, int, int]:
    """Return the sorted tile, the end index of its left block and the start index of its right block.

    If the tile pairs a block with itself, both sides span the whole tile.
    """
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    return tile, int((blocks == low).sum()), int((blocks != high).sum())


def _make_tile_pruner(similarity: SimilarityConfig):
    pruning_thresholds = similarity.hurdles()

    def prune_tile(tile: pa.Table) -> pa.Table:
        """Return nodes that still have a candidate. Left-side nodes store their candidates in a ``partners`` bitmap."""
        tile, left_end, right_start = _split_tile(tile)
        signatures = (
            to_bytes_and_offsets(tile["signature"])[0]
            .view(np.uint16)
            .reshape(len(tile), -1)
        )
        left = signatures[:left_end]
        right = signatures[right_start:]
        candidates = np.triu(
            has_matching_band(left, right, similarity.band_width), 1 - right_start
        )
        pair_mask = np.zeros((len(tile), len(tile)), bool)
        pair_mask[:left_end, right_start:] = prune_candidates(
            left, right, candidates, pruning_thresholds
        )

        kept_indices = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
        bitmaps = np.packbits(pair_mask[np.ix_(kept_indices, kept_indices)], axis=1)
        partners = to_binary_array(
            bitmaps, np.arange(len(kept_indices) + 1) * bitmaps.shape[1]
        )
        return (
            tile.select(["low", "high", "block", "node"])
            .take(kept_indices)
            .append_column("partners", partners)
        )

    return prune_tile


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    common_rows = tile.filter(tile["node"].is_null())
    common_by_block = dict(
        zip(common_rows["block"].to_pylist(), common_rows["shingles"].to_pylist())
    )
    tile, _, _ = _split_tile(tile.filter(tile["node"].is_valid()))
    shingle_sets = [
        np.setxor1d(
            np.frombuffer(delta, np.uint64),
            np.frombuffer(common_by_block[block], np.uint64),
            assume_unique=True,
        )
        for delta, block in zip(tile["shingles"].to_pylist(), tile["block"].to_pylist())
    ]
    left, right = np.nonzero(
        np.unpackbits(
            to_bytes_and_offsets(tile["partners"])[0].reshape(len(tile), -1), axis=1
        )
    )
    is_similar = (
        jaccard_similarity(
            np.concatenate(shingle_sets),
            lengths_to_offsets([len(shingle_set) for shingle_set in shingle_sets]),
            left,
            right,
        )
        >= threshold
    )
    src = np.concatenate([left[is_similar], right[is_similar]])
    dst = np.concatenate([right[is_similar], left[is_similar]])

    link_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    linked_indices = np.flatnonzero(link_counts)
    node_ids = tile["node"].to_numpy()
    return pa.table(
        {
            "node": node_ids[linked_indices],
            "links": link_counts[linked_indices],
            "root": node_ids[roots[linked_indices]],
        }
    )
