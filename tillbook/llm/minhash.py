"""Shingle sets, MinHash signatures, and Bayesian pruning of candidate pairs.

Two signatures match at each position with probability equal to the Jaccard similarity of their sets. After each
block of positions, the match count gives a posterior for that similarity, and pairs that are very unlikely to
reach the threshold are pruned. See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_chunk_ranges,
    ranges,
    find_run_starts,
    tokenize_words,
)

# Number of signature values compared per pruning step.
STEP = 32
# Maximum number of 64-bit bitmap words compared per batch.
WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has no matching band with probability 3e-6, and is pruned with
    a probability of the same order. Both probabilities fall steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_width: int = 5
    tolerance: float = 1e-7

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ValueError("threshold must be in (0, 1] and tolerance in [0, 1)")
        if min(self.shingle_words, self.bands, self.band_width) < 1:
            raise ValueError("shingle_words, bands and band_width must be positive")

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the probability that a pair reaches the threshold, under a uniform prior on its similarity."""
        # The tail of a beta distribution with integer parameters is a binomial sum.
        trials, t = n_compared + 1, self.threshold
        return sum(
            math.comb(trials, k) * t**k * (1 - t) ** (trials - k)
            for k in range(n_matches + 1)
        )

    def hurdles(self) -> list[tuple[int, int]]:
        """Return the pruning thresholds as (values compared, minimum matches to remain a candidate) pairs."""
        num_perm = self.bands * self.band_width
        return [
            (
                n_compared,
                next(
                    (
                        k
                        for k in range(n_compared)
                        if self.posterior(k, n_compared) >= self.tolerance
                    ),
                    n_compared,
                ),
            )
            for n_compared in [*range(STEP, num_perm, STEP), num_perm]
        ]


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array with offsets.

    A text shorter than a shingle yields a single shingle of all its words. A text with no words yields a single
    shingle of all its bytes.
    """
    words = tokenize_words(texts)
    n_words = np.diff(words.offsets)
    # Zero-pad between texts so that no shingle crosses a text boundary.
    text_starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + shingle_words * len(texts), np.uint64)
    padded[ranges(text_starts, n_words)] = words.hashes
    if len(no_word_indices := np.flatnonzero(n_words == 0)):
        hex_tokens = [
            "0" + text.encode().hex()
            for text in texts.take(no_word_indices).to_pylist()
        ]
        padded[text_starts[no_word_indices]] = ~tokenize_words(
            pa.array(hex_tokens)
        ).hashes

    n_windows = len(padded) - shingle_words + 1
    rolling_hashes = padded[:n_windows].copy()
    for offset in range(1, shingle_words):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[offset : offset + n_windows]
    n_shingles = np.maximum(n_words - shingle_words + 1, 1)
    shingles = splitmix64(rolling_hashes[ranges(text_starts, n_shingles)])
    offsets = lengths_to_offsets(n_shingles)

    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_distinct = np.append(True, shingles[1:] != shingles[:-1])
    is_distinct[offsets[:-1]] = True
    return shingles[is_distinct], lengths_to_offsets(
        np.add.reduceat(is_distinct, offsets[:-1], dtype=np.int64)
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return one row of ``num_perm`` MinHash values per set, with each value reduced to 16 bits."""
    hashes = (shingles >> 32).astype(np.uint32) | np.uint32(1)
    multipliers = splitmix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    min_hashes = np.empty((num_perm, len(offsets) - 1), np.uint32)
    permuted = np.empty_like(hashes)
    for row, multiplier in zip(min_hashes, multipliers):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), offsets[:-1], out=row
        )
    return np.ascontiguousarray(splitmix64(min_hashes.T.astype(np.uint64)), np.uint16)


def has_matching_band(
    left: np.ndarray, right: np.ndarray, band_width: int
) -> np.ndarray:
    """Return a boolean matrix marking the ``left`` and ``right`` signature pairs that share at least one LSH band."""
    multipliers = splitmix64(np.arange(1, band_width + 1, dtype=np.uint64))
    left_bands, right_bands = (
        (side.reshape(len(side), -1, band_width) @ multipliers).T
        for side in (left, right)
    )
    has_match = np.zeros((len(left), len(right)), bool)
    for left_band, right_band in zip(left_bands, np.ascontiguousarray(right_bands)):
        has_match |= left_band[:, None] == right_band
    return has_match


def prune_candidates(
    left: np.ndarray,
    right: np.ndarray,
    candidates: np.ndarray,
    thresholds: list[tuple[int, int]],
) -> np.ndarray:
    """Filter the boolean matrix ``candidates`` to the pairs whose signatures meet every pruning threshold."""
    rows, columns = np.nonzero(candidates)
    n_matches = np.zeros(len(rows), np.int32)
    start = 0
    for end, min_matches in thresholds:
        n_matches += (
            left[:, start:end].take(rows, axis=0)
            == right[:, start:end].take(columns, axis=0)
        ).sum(axis=1)
        keep = n_matches >= min_matches
        rows = rows[keep]
        columns = columns[keep]
        n_matches = n_matches[keep]
        start = end
    remaining = np.zeros_like(candidates)
    remaining[rows, columns] = True
    return remaining


def jaccard_similarity(
    shingles: np.ndarray,
    offsets: np.ndarray,
    left_ids: np.ndarray,
    right_ids: np.ndarray,
) -> np.ndarray:
    """Return the exact Jaccard similarity of sets ``left_ids[i]`` and ``right_ids[i]``, using shared-shingle bitmaps."""
    order = np.argsort(shingles)
    doc_freq = np.diff(find_run_starts(shingles[order]), append=len(order))
    is_shared = doc_freq > 1
    set_ids = offsets_to_segment_ids(offsets)[order][np.repeat(is_shared, doc_freq)]
    bit_indices = np.repeat(np.arange(is_shared.sum()), doc_freq[is_shared])
    width = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros((len(offsets) - 1) * width, np.uint64)
    np.add.at(
        bitmaps,
        set_ids * width + (bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    bitmaps = bitmaps.reshape(-1, width)

    intersection = np.empty(len(left_ids), np.int64)
    for start, end in iter_chunk_ranges(np.full(len(left_ids), width), WORDS_PER_BATCH):
        intersection[start:end] = np.bitwise_count(
            bitmaps[left_ids[start:end]] & bitmaps[right_ids[start:end]]
        ).sum(axis=1)
    sizes = np.diff(offsets)
    return intersection / (sizes[left_ids] + sizes[right_ids] - intersection)
