"""Unsupervised topic modeling by clustering TF-IDF word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    count_unique,
    tokenize_words,
)
from tillbook.llm.corpus import bounded_sample, apply_text_udf
from tillbook.llm.vectors import (
    FEATURE_BITS,
    NUM_FEATURES,
    SparseCounts,
    SparseVectors,
    spherical_kmeans,
    normalize_columns,
    compute_idf,
    build_tfidf_vectors,
)

CLUSTERING_STEPS = 5
# Start with several seeds per topic so that every topic is likely to get at least one.
SEEDS_PER_TOPIC = 4
# IDF floor, which is the weight of a word that occurs in every text.
MIN_IDF = 0.01


@dataclass(frozen=True)
class TopicModel:
    """IDF weights and a centroid matrix with one row per hashed word and one column per topic, largest topic first."""

    idf: np.ndarray
    centroids: np.ndarray

    def topics_of(self, words: TokenizedTexts) -> pa.Array:
        """Return each text's nearest topic id as a string (lowest on ties), or null if there are no words or topics."""
        similarities = build_tfidf_vectors(
            _word_counts(words), len(words.offsets) - 1, self.idf
        ).dot(self.centroids)
        if not similarities.size:
            return pa.nulls(len(similarities), pa.string())
        return pa.array(
            similarities.argmax(axis=1), mask=np.diff(words.offsets) == 0
        ).cast(pa.string())


def train_topic_model(
    docs: DataFrame, num_topics: int = 8, max_examples: int = 2_000
) -> TopicModel:
    """Fit up to ``num_topics`` clusters on at most ``max_examples`` distinct texts. IDF is computed over all rows."""
    idf = np.maximum(
        compute_idf(docs, lambda texts: _word_counts(tokenize_words(texts))), MIN_IDF
    )

    def vectorize(texts: pa.Array) -> pa.Array:
        offsets, features, weights = build_tfidf_vectors(
            _word_counts(tokenize_words(texts)), len(texts), idf
        )
        entries = pa.StructArray.from_arrays(
            [features.astype(np.int32), weights], ["feature", "weight"]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)

    vector_col = apply_text_udf(
        "text", vectorize, "array<struct<feature: int, weight: float>>"
    )
    sample = bounded_sample(docs.select("text"), max_examples).selectExpr(
        "text", "xxhash64(text) AS order"
    )
    examples = (
        sample.select("order", vector_col.alias("vector"))
        .where("size(vector) > 0")
        .toArrow()
        .sort_by("order")
    )
    if not len(examples):
        return TopicModel(idf, np.empty((NUM_FEATURES, 0), np.float32))
    vectors = examples["vector"].combine_chunks()
    field_arrays = (field.to_numpy() for field in vectors.flatten().flatten())
    return TopicModel(
        idf,
        _fit_centroids(
            SparseVectors(
                lengths_to_offsets(vectors.value_lengths().to_numpy()), *field_arrays
            ),
            num_topics,
        ),
    )


def _fit_centroids(vectors: SparseVectors, num_topics: int) -> np.ndarray:
    """Over-cluster using the first (randomly ordered) vectors as seeds, then greedily merge the lowest-loss pairs."""
    indices = np.arange(len(vectors.offsets) - 1)
    seeds = vectors.sums(
        indices == seed for seed in indices[: SEEDS_PER_TOPIC * num_topics]
    )
    cluster_sums = vectors.sums(
        spherical_kmeans(vectors, vectors.dot(seeds).argmax(axis=1), CLUSTERING_STEPS)
    )
    while cluster_sums.shape[1] > num_topics:
        # The norm of a cluster's sum equals its members' total cosine similarity to the centroid.
        gram = cluster_sums.T @ cluster_sums
        sq_norms = np.diag(gram)
        merge_loss = (
            np.add.outer(sq_norms**0.5, sq_norms**0.5)
            - (np.add.outer(sq_norms, sq_norms) + 2 * gram) ** 0.5
        )
        np.fill_diagonal(merge_loss, np.inf)
        target, source = np.unravel_index(merge_loss.argmin(), merge_loss.shape)
        cluster_sums[:, target] += cluster_sums[:, source]
        cluster_sums = np.delete(cluster_sums, source, axis=1)
    clusters = spherical_kmeans(
        vectors,
        vectors.dot(normalize_columns(cluster_sums)).argmax(axis=1),
        CLUSTERING_STEPS,
    )
    return normalize_columns(
        vectors.sums(sorted(clusters, key=np.count_nonzero, reverse=True))
    )


def _word_counts(words: TokenizedTexts) -> SparseCounts:
    packed_keys, counts = count_unique(
        offsets_to_segment_ids(words.offsets) << FEATURE_BITS
        | (words.hashes >> 64 - FEATURE_BITS).view(np.int64)
    )
    return packed_keys >> FEATURE_BITS, packed_keys & NUM_FEATURES - 1, counts
