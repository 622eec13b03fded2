"""Suffix sorting by bucket-pointer refinement.

Suffixes are first bucketed by a short prefix, and each one stores a pointer to its bucket. A bucket whose suffixes
share a ``d``-byte prefix is refined by sorting them on the pointers of the suffixes that start ``d`` bytes later.
Pointers are updated in place, so the next pass reuses them and doubles the sorted prefix length. See Schuermann and
Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).
"""

import numpy as np

from tillbook.llm.arrays import sliding_uint64_view, find_run_starts

Q_GRAM = 5


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data``, sorted on the first ``depth`` bytes, and each suffix's bucket pointer.

    A pointer is the start index of the bucket in the suffix array. Two suffixes of at least ``depth`` bytes
    therefore have the same pointer if and only if their first ``depth`` bytes are equal.
    """
    size, prefix_len = len(data), min(Q_GRAM, depth)
    qgrams = sliding_uint64_view(np.append(data, np.zeros(7, np.uint8))).byteswap() >> (
        64 - 8 * prefix_len
    )
    # Positions past the end of the data point to a sentinel bucket that sorts first.
    suffixes = np.arange(size)
    pointers = np.full(size + depth, -1)
    tied_positions = _split_buckets(
        suffixes, pointers, np.arange(size), qgrams.view(np.int64), 8 * prefix_len
    )
    _refine_buckets(suffixes, pointers, tied_positions, prefix_len, depth)
    return suffixes, pointers[:size]


def _refine_buckets(
    suffixes: np.ndarray,
    pointers: np.ndarray,
    positions: np.ndarray,
    prefix_len: int,
    depth: int,
) -> None:
    """Recursively refine the buckets at ``positions``, which are already sorted on their first ``prefix_len`` bytes."""
    if prefix_len == depth or not len(positions):
        return
    offset = min(prefix_len, depth - prefix_len)
    bits = len(pointers).bit_length()
    members = suffixes[positions]
    keys = pointers[members] << bits | pointers[members + offset] + 1
    _refine_buckets(
        suffixes,
        pointers,
        _split_buckets(suffixes, pointers, positions, keys, 2 * bits),
        prefix_len + offset,
        depth,
    )


def _split_buckets(
    suffixes: np.ndarray,
    pointers: np.ndarray,
    positions: np.ndarray,
    keys: np.ndarray,
    key_bits: int,
) -> np.ndarray:
    """Sort the suffixes at ``positions`` by ``keys``, update their pointers, and return the positions still tied."""
    index_bits = len(positions).bit_length()
    if key_bits + index_bits < 64:
        # Sorting keys with the index packed into their low bits is several times faster than argsort.
        packed = np.sort(keys << index_bits | np.arange(len(positions)))
        order = packed & ((1 << index_bits) - 1)
        keys = packed >> index_bits
    else:
        order = np.argsort(keys)
        keys = keys[order]
    members = suffixes[positions][order]
    bucket_starts = find_run_starts(keys)
    bucket_sizes = np.diff(bucket_starts, append=len(keys))
    suffixes[positions] = members
    pointers[members] = np.repeat(positions[bucket_starts], bucket_sizes)
    return positions[np.repeat(bucket_sizes > 1, bucket_sizes)]
