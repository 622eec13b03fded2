"""Split text into pieces: runs of consecutive, overlapping byte windows that share an anchor (minimizer) hash."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.arrays import (
    to_binary_array,
    sliding_uint64_view,
    splitmix64,
    lengths_to_offsets,
)

# Maximum windows per piece, so that a 32-bit mask can hold one flag per window.
MAX_WINDOWS = 32
# Anchors are computed in batches of this many windows so that the working set fits in the CPU cache.
WINDOWS_PER_BATCH = 1 << 14

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """The bytes, window count and source document id of each piece."""

    texts: pa.Array
    windows: np.ndarray
    doc_ids: np.ndarray

    def take(self, indices: np.ndarray) -> "Pieces":
        return Pieces(
            self.texts.take(indices), self.windows[indices], self.doc_ids[indices]
        )


class DistinctPieces:
    """Pieces deduplicated by content, each keeping the lowest document id among its duplicates."""

    def __init__(self, all_pieces: Pieces):
        encoded = all_pieces.texts.dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._windows = all_pieces.windows
        self._doc_ids = all_pieces.doc_ids
        self.examples = np.empty(len(encoded.dictionary), np.int64)
        self.examples[self._codes] = np.arange(len(self._codes))
        min_doc_ids = all_pieces.doc_ids[self.examples]
        np.minimum.at(min_doc_ids, self._codes, all_pieces.doc_ids)
        self.pieces = Pieces(
            encoded.dictionary, all_pieces.windows[self.examples], min_doc_ids
        )

    def spread(self, removal_masks: np.ndarray) -> np.ndarray:
        """Expand the distinct pieces' removal masks to all pieces. Duplicates in later documents are fully removed."""
        is_later_doc = self._doc_ids > self.pieces.doc_ids[self._codes]
        return np.where(
            is_later_doc, (1 << self._windows) - 1, removal_masks[self._codes]
        )


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each piece of the texts delimited by ``offsets``.

    A window's anchor is the minimum hash over its substrings of about half the window size. No window spans two texts.
    """
    n_windows = len(data) - window_size + 1
    # Force a run boundary at the start of each text and at the first window that would extend past its end.
    is_forced_boundary = np.zeros(len(data) + 1, bool)
    is_forced_boundary[offsets] = is_forced_boundary[
        np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    ] = True
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_anchor = np.uint64(0)
    for batch_start in range(0, n_windows, WINDOWS_PER_BATCH):
        batch_anchors = _window_anchors(
            data[batch_start : batch_start + WINDOWS_PER_BATCH + window_size - 1],
            window_size,
        )
        is_run_start = is_forced_boundary[
            batch_start : batch_start + len(batch_anchors)
        ]
        is_run_start[0] |= batch_anchors[0] != prev_anchor
        is_run_start[1:] |= batch_anchors[1:] != batch_anchors[:-1]
        run_starts = np.flatnonzero(is_run_start)
        prev_anchor = batch_anchors[-1]
        starts.append(run_starts + batch_start)
        anchors.append(batch_anchors[run_starts])
    starts = np.concatenate(starts)
    anchors = splitmix64(np.concatenate(anchors))
    run_lengths = np.diff(starts, append=n_windows)

    in_bounds = starts + window_size <= np.repeat(
        offsets[1:], np.diff(np.searchsorted(starts, offsets))
    )
    pieces_per_run = in_bounds * ((run_lengths + MAX_WINDOWS - 1) // MAX_WINDOWS)
    run_ids = np.repeat(np.arange(len(starts)), pieces_per_run)
    offset_in_run = MAX_WINDOWS * (
        np.arange(len(run_ids)) - lengths_to_offsets(pieces_per_run)[run_ids]
    )
    return (
        starts[run_ids] + offset_in_run,
        np.minimum(run_lengths[run_ids] - offset_in_run, MAX_WINDOWS),
        anchors[run_ids],
    )


def window_hashes(data: np.ndarray, starts: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the full contents of the window at each position in ``starts``."""
    blocks = sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, window_size - 8, 8), window_size - 8]:
        hashes = splitmix64(hashes + blocks[starts + offset])
    return hashes


def gather_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Gather short, possibly overlapping slices of ``data`` into a binary array."""
    max_size = int(sizes.max(initial=1))
    rows = sliding_window_view(np.append(data, np.zeros(max_size, np.uint8)), max_size)[
        starts
    ]
    return to_binary_array(
        rows[np.tri(max_size + 1, max_size, -1, bool)[sizes]], lengths_to_offsets(sizes)
    )


def covered_spans(
    starts: np.ndarray, masks: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge flagged windows into maximal spans within the texts delimited by ``offsets``; return their starts and ends.

    Bit ``b`` of ``masks[i]`` flags the window at ``starts[i] + b``.
    """
    flagged = np.flatnonzero(masks)
    set_bits = np.flatnonzero(
        np.unpackbits(
            masks[flagged].astype("<u4").view(np.uint8), bitorder="little"
        ).view(bool)
    )
    window_starts = starts[flagged][set_bits // MAX_WINDOWS] + set_bits % MAX_WINDOWS
    is_span_start = np.ones(len(window_starts) + 1, bool)
    is_span_start[1:-1] = np.diff(window_starts) > window_size
    is_span_start[np.searchsorted(window_starts, offsets)] = True
    return (
        window_starts[is_span_start[:-1]],
        window_starts[is_span_start[1:]] + window_size,
    )


def _window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    anchor_bytes = window_size // 16 * 8
    blocks = sliding_uint64_view(data).copy()
    blocks *= _HASH_MULTIPLIER
    blocks ^= blocks >> 29
    n_substrings = len(data) - anchor_bytes + 1
    min_hashes = np.zeros(n_substrings, np.uint64)
    for offset in range(0, anchor_bytes, 8):
        min_hashes += blocks[offset : offset + n_substrings]
        min_hashes *= _HASH_MULTIPLIER
    width = 1
    target_width = window_size - anchor_bytes + 1
    while width < target_width:
        step = min(width, target_width - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes
