"""Sparse TF-IDF vectors over hashed features, and clustering by cosine similarity."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from tillbook.llm.corpus import compute_document_frequencies

FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS

# Term counts in COO format: (text index, feature, count) for each distinct feature of a text, sorted by text index.
SparseCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


class SparseVectors(NamedTuple):
    """Unit or empty vectors in CSR format. Vector ``i`` has its features and weights at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        """Return the dot product of every vector with every column of a dense matrix."""
        products = np.empty((len(self.offsets) - 1, matrix.shape[1]))
        for row, (start, end) in enumerate(
            zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist())
        ):
            products[row] = self.weights[start:end] @ matrix.take(
                self.features[start:end], axis=0
            )
        return products

    def sums(self, masks: Iterable[np.ndarray]) -> np.ndarray:
        """Sum the vectors selected by each boolean mask, returning one dense column per mask."""
        row_ids = offsets_to_segment_ids(self.offsets)
        return np.column_stack(
            [
                np.bincount(self.features, self.weights * mask[row_ids], NUM_FEATURES)
                for mask in masks
            ]
        )


def compute_idf(
    docs_df: DataFrame, count_features: Callable[[pa.Array], SparseCounts]
) -> np.ndarray:
    """Compute the smoothed inverse document frequency of every feature over the ``text`` column."""
    freq_table = compute_document_frequencies(
        docs_df, lambda texts: count_features(texts)[1]
    ).toArrow()
    doc_freqs = np.bincount(
        freq_table["feature"].to_numpy(),
        freq_table["documents"].to_numpy(),
        NUM_FEATURES,
    )
    return np.log((1 + docs_df.count()) / (1 + doc_freqs)).astype(np.float32)


def build_tfidf_vectors(
    counts: SparseCounts, n_texts: int, idf: np.ndarray
) -> SparseVectors:
    """Build an L2-normalised TF-IDF vector for each text, weighting each feature by ``sqrt(count) * idf``."""
    row_ids, features, term_counts = counts
    offsets = np.searchsorted(row_ids, np.arange(n_texts + 1))
    weights = np.sqrt(term_counts, dtype=np.float32) * idf[features]
    weights /= np.repeat(np.sqrt(row_sums(weights**2, offsets)), np.diff(offsets))
    return SparseVectors(offsets, features, weights)


def concat_non_empty(batches: Iterable[SparseVectors]) -> SparseVectors:
    """Concatenate batches of vectors, dropping vectors with no features."""
    offsets, features, weights = zip(*batches)
    sizes = np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
    return SparseVectors(
        lengths_to_offsets(sizes[sizes > 0]),
        np.concatenate(features),
        np.concatenate(weights),
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` between consecutive offsets."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows])
    return sums


def normalize_columns(matrix: np.ndarray) -> np.ndarray:
    """Scale each column to unit L2 norm."""
    return (matrix / np.linalg.norm(matrix, axis=0)).astype(np.float32)


def spherical_kmeans(
    vectors: SparseVectors, assignments: np.ndarray, n_iter: int, min_share: float = 0
) -> list[np.ndarray]:
    """Run spherical k-means and return a membership mask per cluster. Clusters below ``min_share`` are dropped."""
    for iteration in range(n_iter):
        cluster_sizes = np.bincount(assignments)
        retained_ids = np.flatnonzero(
            cluster_sizes
            >= np.clip(min_share * len(assignments), 1, cluster_sizes.max())
        )
        masks = [assignments == cluster_id for cluster_id in retained_ids]
        if iteration + 1 < n_iter:
            assignments = vectors.dot(normalize_columns(vectors.sums(masks))).argmax(
                axis=1
            )
    return masks
