"""Vectorised helpers for processing text in Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in chunks of about this size to bound task memory and fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_SEPARATORS_TO_ZERO = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
)
# The mask at index n selects the first n bytes of a little-endian uint64.
PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Flattened word arrays for a batch of texts. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenise texts and return each word's 64-bit hash, eight-byte prefix and byte length.

    Texts are lower-cased and split on non-alphanumeric ASCII characters.
    """
    lowered = pc.utf8_lower(texts).cast(pa.large_binary())
    joined = b"\0".join([b"", *lowered.to_pylist(), bytes(8)]).translate(
        _SEPARATORS_TO_ZERO
    )
    data = np.frombuffer(joined, np.uint8)
    in_word = data != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    offsets = np.searchsorted(starts, lengths_to_offsets(byte_lengths(lowered) + 1))
    return TokenizedTexts(*hash_spans(data, starts, lengths), lengths, offsets)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and eight-byte prefix of each span. ``data`` must end with eight padding bytes."""
    blocks = sliding_uint64_view(data)
    prefixes = blocks[starts] & PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = splitmix64(prefixes)

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    byte_offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
    tail_blocks = (
        blocks[starts[span_ids] + byte_offsets]
        & PREFIX_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    np.add.at(
        hashes,
        span_ids,
        splitmix64(splitmix64(tail_blocks) + byte_offsets.astype(np.uint64)),
    )
    return hashes, prefixes


def iter_text_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``CHUNK_BYTES`` without splitting a text. Nulls become empty strings."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    for start, end in iter_chunk_ranges(byte_lengths(texts) + 1, CHUNK_BYTES):
        yield texts[start:end]


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive chunks of rows whose ``text`` column totals about ``chunk_bytes`` bytes."""
    for batch in batches:
        for start, end in iter_chunk_ranges(
            byte_lengths(batch["text"].fill_null("")) + 1, chunk_bytes
        ):
            yield batch[start:end]


def iter_chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose total size, excluding the last item, is at most ``limit``."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    return pairwise([*starts.tolist(), len(sizes)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def to_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build one binary value per segment ``items[offsets[i]:offsets[i + 1]]``. Inverse of ``to_bytes_and_offsets``."""
    data = np.ascontiguousarray(items).reshape(-1).view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 starting at each byte position."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the ``offsets`` that delimit the segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    starts = find_run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def lookup_sorted(
    sorted_hashes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_hashes``, and their positions in that array."""
    # Most values are absent, and a bitmap prefilter rejects them much faster than a binary search.
    low_bits_mask = (1 << 20) - 1
    bitmap = np.zeros(low_bits_mask + 1, bool)
    bitmap[(sorted_hashes & low_bits_mask).astype(np.intp)] = True
    candidates = np.flatnonzero(bitmap[(values & low_bits_mask).astype(np.intp)])
    positions = np.minimum(
        np.searchsorted(sorted_hashes, values[candidates]), len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == values[candidates]
    return candidates[is_match], positions[is_match]
