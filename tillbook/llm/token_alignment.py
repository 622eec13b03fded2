"""Token alignment between two tokenizers, for cross-tokenizer distillation or model transfer.

A is a byte-level BPE tokenizer and B is a SentencePiece tokenizer. ``align_tokens`` splits each text's two token
sequences into groups that cover the same bytes, ``count_links`` aggregates them into a corpus-wide table of id pairs,
and ``score_links`` uses that table to score how common each document's links are.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, iter_row_chunks
from tillbook.llm.corpus import fits_broadcast, flatten_packed_rows
from tillbook.llm.lockstep import (
    ID_BITS,
    count_linked_pairs,
    build_alignment_groups,
    serialize_groups,
)
from tillbook.llm.token_encoding import PairEncoder, Tokens, Vocabularies
from tillbook.operators.skew import salted_join_by_count
from tillbook.sources.sinks import write_table
from tillbook.storage import checkpoint, resolve_output_folder

# Bytes of text aligned per vectorized batch. Larger batches amortize the per-step cost but use more memory.
BATCH_BYTES = 1 << 20
# Each distinct word is tokenized only once per chunk of this size.
CHUNK_BYTES = 32 << 20
ALIGNMENT_SCHEMA = """doc_id long, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>, groups string,
    n_links long, links array<struct<a_id: int, b_id: int, n_links: long>>"""


def align_tokens(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Tokenize each row's full ``text`` with a leading space and return ``doc_id``, token ids, groups and links.

    ``a_cuts`` and ``b_cuts`` are the end offsets of each group in ``a_ids`` and ``b_ids``, and ``groups`` serializes
    the groups as ``a1,a2|b1;a3|b2,b3``. ``links`` lists each distinct linked id pair with its share of ``n_links``.

    Special token strings are treated as plain text. A text has no tokens if it is null or empty, or if it does not
    round-trip through both tokenizers. Rows are aligned independently, without a shuffle, so duplicate rows and null
    ids are preserved. Empty input produces empty output. Other columns are ignored.
    """
    broadcast_vocabularies = docs.sparkSession.sparkContext.broadcast(
        tuple(vocabularies)
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_row_chunks(batches, CHUNK_BYTES):
            encoder = encoder or _build_validated_encoder(
                Vocabularies(*broadcast_vocabularies.value)
            )
            sub_batches = list(iter_row_chunks([chunk], BATCH_BYTES))
            for batch, (a, b) in zip(
                sub_batches, encoder.encode([batch["text"] for batch in sub_batches])
            ):
                yield _align_batch(batch["doc_id"], a, b)

    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(align_partition, ALIGNMENT_SCHEMA)


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the ``documents`` for each linked (``a_id``, ``b_id``) pair. Duplicate rows are counted separately.

    ``is_best`` marks the pairs with the highest count for their ``a_id``, including ties.
    """
    counts = (
        aligned.select(F.inline("links"))
        .groupBy("a_id", "b_id")
        .agg(F.count("*").alias("documents"))
    )
    # Each window partition has at most one row per b_id, so its size is bounded by B's vocabulary.
    return counts.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` with the scores ``n_best`` and ``count_sum``.

    ``n_best`` is the number of links that are the best match for their ``a_id``, and ``count_sum`` is the sum of the
    links' document counts. Rows without links get zeros. Existing columns with these names are overwritten.

    The input is materialized first to avoid tokenizing twice, so select only the columns you need.
    """
    spark = aligned.sparkSession
    other_columns = F.struct("*").dropFields("links")
    with_row_ids = aligned.select(
        F.monotonically_increasing_id().alias("number"),
        other_columns.alias("row"),
        "links",
    )
    materialized = write_table(
        with_row_ids, f"{resolve_output_folder(spark, None)}/alignments"
    )

    pair_key = F.expr(f"shiftleft(bigint(a_id), {ID_BITS}) | b_id AS pair")
    counts = checkpoint(
        count_links(materialized).select(pair_key, "documents", "is_best")
    )
    links = materialized.select("number", F.inline("links")).select(
        "number", pair_key, "n_links"
    )
    if fits_broadcast(counts, 32):
        links_with_counts = links.join(F.broadcast(counts), "pair")
    else:
        links_with_counts = salted_join_by_count(
            links, counts, "pair", "documents", spread_by="number"
        )
    scores = links_with_counts.groupBy("number").agg(
        F.expr("sum(if(is_best, n_links, 0)) AS n_best"),
        F.expr("sum(n_links * documents) AS count_sum"),
    )
    score_struct = F.struct(
        *(F.zeroifnull(name).alias(name) for name in ("n_best", "count_sum"))
    )
    return flatten_packed_rows(
        materialized.join(scores, "number", "left").select(
            "row", score_struct.alias("added")
        )
    )


def _build_validated_encoder(vocabularies: Vocabularies) -> PairEncoder:
    encoder = PairEncoder(vocabularies)
    if any(len(tokenizer.token_bytes) > 1 << ID_BITS for tokenizer in encoder.sides):
        raise ValueError(f"a vocabulary may have at most {1 << ID_BITS} entries")
    return encoder


def _align_batch(doc_ids: pa.Array, a: Tokens, b: Tokens) -> pa.RecordBatch:
    groups = build_alignment_groups(a, b)
    pairs = count_linked_pairs(a, b, groups)

    def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    def build_cuts(bounds: np.ndarray, token_offsets: np.ndarray) -> pa.Array:
        relative_ends = bounds[1:] - np.repeat(
            token_offsets[:-1], np.diff(groups.offsets)
        )
        return to_list_array(groups.offsets, relative_ends.astype(np.int32))

    links = pa.StructArray.from_arrays(
        [pairs.a_ids, pairs.b_ids, pairs.n_links], ["a_id", "b_id", "n_links"]
    )
    columns = {
        "doc_id": doc_ids,
        "a_ids": to_list_array(a.offsets, a.ids),
        "b_ids": to_list_array(b.offsets, b.ids),
        "a_cuts": build_cuts(groups.a, a.offsets),
        "b_cuts": build_cuts(groups.b, b.offsets),
        "groups": pa.array(serialize_groups(a, b, groups), pa.string()),
        "n_links": np.diff(lengths_to_offsets(groups.n_links)[groups.offsets]),
        "links": to_list_array(pairs.offsets, links),
    }
    return pa.record_batch(columns)
