"""Mine the frequent phrases of a corpus with exact counts, using the two-pass Partition (SON) algorithm.

Texts are hash-partitioned into shards. A phrase that occurs ``min_count`` times overall must reach the local support
``min_count / shards`` in at least one shard, so mining every shard exhaustively at that support has no false negatives.
The union of the local candidates is then counted over the whole corpus. See Savasere, Omiecinski and Navathe, "An
Efficient Algorithm for Mining Association Rules in Large Databases" (1995).

Most phrases occur once. These are shuffled only in the first pass and only as hashes; the text shuffled in the second
pass is little more than the result. A shard is far too large for one task, so its hashes are range-partitioned and
each range is counted separately. The candidate set is stored in a Bloom filter of bounded size. Hash collisions and a
saturated filter only add false positives, which the exact count then rejects.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_binary_array,
    byte_lengths,
    hash_spans,
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_bytes_and_offsets,
    iter_row_chunks,
    find_run_starts,
)
from tillbook.storage import checkpoint

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
MAX_SHARDS = 64
# Approximate amount of text whose phrases are sorted at once, on both the map and reduce sides.
CHUNK_BYTES = 8 << 20
# Maximum number of messages a sender splits its hashes into. More hash ranges require multiple shuffle rounds.
FAN_OUT = 256
# The Bloom filter has one 64-bit slot per four candidates, capped at this many slots (64 MB).
MAX_FILTER_SLOTS = 1 << 23
SLOTS_PER_ROW = 1 << 12
ROWS_PER_BATCH = 1 << 16

_NORMALIZATION_TABLE = bytes.maketrans(
    PHRASE_DELIMITERS + b"\t", b"\n" * len(PHRASE_DELIMITERS) + b" "
).lower()
# Only the upper six bytes of a hash are shuffled, and the lowest bits of those hold the shard id.
_TRUNCATED_BITS = 16
_MESSAGE_SCHEMA = "team long, hash_range long, hashes binary"
_COUNT_COLUMNS = ["lang", "phrase", "count"]


class _TokenizedTexts(NamedTuple):
    """A tokenized batch: each word's bytes, hash, delimited segment index and text index, plus each text's hash."""

    spelled: pa.Array
    hashes: np.ndarray
    pieces: np.ndarray
    texts: np.ndarray
    text_hashes: np.ndarray


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    shards: int = 3,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each ``lang`` and ``phrase`` of up to ``max_words`` words whose ``count`` is at least ``min_count``.

    A-Z are lowercased and words are split on spaces and tabs. A phrase is a sequence of consecutive words with no
    ``PHRASE_DELIMITERS`` between them, joined by single spaces. Overlapping occurrences are counted. The row for the
    empty phrase holds the language's total word count. The result does not depend on ``shards``; more shards mean a
    lower local support and more candidates.

    A null ``lang`` becomes ``und``, and null and empty texts have no words. Texts are not truncated, duplicate rows
    are each counted, other columns are ignored, and empty input gives empty output.
    """
    if min_count < 1 or max_words < 2 or not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"min_count must be positive, max_words at least 2, and shards from 1 to {MAX_SHARDS}"
        )
    texts = docs.selectExpr(
        "coalesce(string(lang), 'und') AS lang", "coalesce(string(text), '') AS text"
    )
    candidates = _find_local_candidates(
        texts, math.ceil(min_count / shards), max_words, shards, chunk_bytes
    )
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(checkpoint(candidates))
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, chunk_bytes):
            yield from _count_chunk_phrases(chunk, max_words, bloom.value)

    # Counts are already pre-aggregated, so repartition first to skip a redundant map-side hash aggregation.
    partial_counts = texts.mapInArrow(
        count_partition, "lang string, phrase string, count long"
    ).repartition("lang", "phrase")
    return (
        partial_counts.groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= min_count)
    )


def _find_local_candidates(
    texts: DataFrame, min_support: int, max_words: int, shards: int, chunk_bytes: int
) -> DataFrame:
    """Return the ``hash`` of every phrase of two or more words that occurs at least ``min_support`` times in one shard.

    Senders start in one group (the ``team`` column) per chunk of text. Each shuffle round merges groups and narrows
    each task's hash range by the same factor, so task and message sizes stay constant as the corpus grows.
    """
    n_groups = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // chunk_bytes + 1
    n_rounds = max(math.ceil(math.log(n_groups, FAN_OUT)), 1)
    fan_out = math.ceil(n_groups ** (1 / n_rounds))
    low_bits = _TRUNCATED_BITS + (shards - 1).bit_length()

    def pack_messages(
        hashes: np.ndarray, group_id: int, round_num: int
    ) -> pa.RecordBatch:
        hashes = _cap_duplicates(min_support, np.sort(hashes))
        hash_ranges = ((hashes >> 32) * np.uint64(fan_out**round_num) >> 32).view(
            np.int64
        )
        starts = find_run_starts(hash_ranges)
        truncated = hashes.view(np.uint16).reshape(-1, 4)[:, 1:]
        range_ids = hash_ranges[starts]
        packed = to_binary_array(truncated, 3 * np.append(starts, len(hashes)))
        merged_group_ids = np.full_like(
            range_ids, group_id % fan_out ** (n_rounds - round_num)
        )
        return pa.record_batch(
            {"team": merged_group_ids, "hash_range": range_ids, "hashes": packed}
        )

    def emit_phrase_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, chunk_bytes):
            hashes = [np.empty(0, np.uint64)]
            for batch in iter_row_chunks([chunk]):
                words = _tokenize(batch)
                shard_bits = (words.text_hashes % np.uint64(shards) << _TRUNCATED_BITS)[
                    words.texts
                ]
                hashes += [
                    phrase_hashes >> low_bits << low_bits | shard_bits[starts]
                    for _, starts, phrase_hashes in _iter_phrase_hashes(
                        words, max_words
                    )
                ]
            yield pack_messages(np.concatenate(hashes), chunk["sender"][0].as_py(), 1)

    def make_repacker(round_num: int):
        return lambda received: pa.Table.from_batches(
            [
                pack_messages(
                    _unpack_hashes(received), received["team"][0].as_py(), round_num
                )
            ]
        )

    def find_frequent_hashes(received: pa.Table) -> pa.Table:
        hashes = np.sort(_unpack_hashes(received))
        shifted = hashes[min_support - 1 :]
        frequent = shifted[shifted == hashes[: len(shifted)]] >> low_bits << low_bits
        return pa.table({"hash": _cap_duplicates(1, frequent).view(np.int64)})

    messages = texts.withColumn("sender", F.spark_partition_id()).mapInArrow(
        emit_phrase_hashes, _MESSAGE_SCHEMA
    )
    for round_num in range(2, n_rounds + 1):
        messages = messages.groupBy("team", "hash_range").applyInArrow(
            make_repacker(round_num), _MESSAGE_SCHEMA
        )
    return messages.groupBy("hash_range").applyInArrow(
        find_frequent_hashes, "hash long"
    )


def _cap_duplicates(copies: int, sorted_values: np.ndarray) -> np.ndarray:
    """Keep at most ``copies`` of each value in a sorted array, which bounds the shuffle volume of a hot phrase."""
    keep = np.ones(len(sorted_values), bool)
    keep[copies:] = sorted_values[copies:] != sorted_values[:-copies]
    return sorted_values[keep]


def _unpack_hashes(messages: pa.Table) -> np.ndarray:
    truncated = (
        to_bytes_and_offsets(messages["hashes"])[0].view(np.uint16).reshape(-1, 3)
    )
    return np.pad(truncated, [(0, 0), (1, 0)]).ravel().view(np.uint64)


def _build_bloom_filter(candidates: DataFrame) -> np.ndarray:
    """Build a Bloom filter of all candidates. Executors build it in parallel, one row of slots per group."""
    n_slots = min(
        max(1 << (candidates.count() // 4).bit_length(), SLOTS_PER_ROW),
        MAX_FILTER_SLOTS,
    )
    row_width = min(SLOTS_PER_ROW, n_slots)

    def build_filter_row(group: pa.Table) -> pa.Table:
        slots, masks = _bloom_slots_and_masks(
            group["hash"].to_numpy().view(np.uint64), n_slots
        )
        row_bits = np.zeros(row_width, np.uint64)
        np.bitwise_or.at(row_bits, slots % row_width, masks)
        return pa.table({"row": group["row"][:1], "bits": [row_bits.tobytes()]})

    row_index = F.expr(
        f"(shiftrightunsigned(hash, 40) & {n_slots - 1}) div {row_width}"
    )
    filter_rows = (
        candidates.withColumn("row", row_index)
        .groupBy("row")
        .applyInArrow(build_filter_row, "row long, bits binary")
        .toArrow()
    )
    bloom = np.zeros((n_slots // row_width, row_width), np.uint64)
    bloom[filter_rows["row"].to_numpy()] = (
        to_bytes_and_offsets(filter_rows["bits"])[0]
        .view(np.uint64)
        .reshape(-1, row_width)
    )
    return bloom.ravel()


def _bloom_slots_and_masks(
    hashes: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's slot index and three-bit mask. The lowest hash bits are ignored, as they hold the shard id."""
    first_bit, second_bit, third_bit = (
        np.uint64(1) << (hashes >> shift & np.uint64(63)) for shift in (22, 28, 34)
    )
    return (hashes >> 40).astype(
        np.intp
    ) & n_slots - 1, first_bit | second_bit | third_bit


def _count_chunk_phrases(
    chunk: pa.RecordBatch, max_words: int, bloom: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield counts of a chunk's words and candidate phrases, with each language's word total under the empty phrase.

    Phrases are counted by collision-free integer id: the id of the phrase without its last word, combined with that
    word's index in the chunk's vocabulary. Only one occurrence of each phrase is decoded to a string.
    """
    languages = chunk["lang"].dictionary_encode()
    tokens, n_words, max_lengths = zip(
        *(
            _candidate_lengths(batch, max_words, bloom)
            for batch in iter_row_chunks([chunk])
        )
    )
    encoded = pa.chunked_array(tokens).dictionary_encode().combine_chunks()
    word_ids = encoded.indices.to_numpy()
    max_lengths = np.concatenate(max_lengths)
    lang_ids = np.repeat(languages.indices.to_numpy(), np.concatenate(n_words))

    def build_batch(
        starts: np.ndarray, length: int, counts: np.ndarray
    ) -> pa.RecordBatch:
        words = (encoded.dictionary.take(word_ids[starts + n]) for n in range(length))
        phrases = pc.binary_join_element_wise(*words, b" ").view(pa.string())
        return pa.record_batch(
            [languages.dictionary.take(lang_ids[starts]), phrases, counts],
            _COUNT_COLUMNS,
        )

    word_totals = np.bincount(lang_ids, minlength=len(languages.dictionary))
    yield pa.record_batch(
        [languages.dictionary, pa.repeat("", len(word_totals)), word_totals],
        _COUNT_COLUMNS,
    )
    starts, phrase_ids = np.arange(len(word_ids), dtype=np.int32), lang_ids
    for length in range(1, max_words + 1):
        is_candidate = max_lengths[starts] >= length
        starts = starts[is_candidate]
        encoded_phrases = pa.array(
            phrase_ids[is_candidate].astype(np.int64) << 32
            | word_ids[starts + length - 1]
        ).dictionary_encode()
        phrase_ids = encoded_phrases.indices.to_numpy()
        phrase_starts = np.empty(len(encoded_phrases.dictionary), np.int32)
        phrase_starts[phrase_ids] = starts
        counts = np.bincount(phrase_ids)
        for offset in range(0, len(phrase_starts), ROWS_PER_BATCH):
            yield build_batch(
                phrase_starts[offset : offset + ROWS_PER_BATCH],
                length,
                counts[offset : offset + ROWS_PER_BATCH],
            )


def _candidate_lengths(
    batch: pa.RecordBatch, max_words: int, bloom: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the words, the word count per text, and the length of the longest candidate starting at each word.

    Uses Apriori pruning: sub-phrases of a frequent phrase are frequent, so a phrase is skipped unless it remains a
    candidate both without its first word and without its last. This removes most false positives of a saturated filter.
    """
    words = _tokenize(batch)
    max_lengths = np.ones(len(words.hashes), np.min_scalar_type(max_words))
    for length, starts, hashes in _iter_phrase_hashes(words, max_words):
        is_eligible = (
            np.minimum(max_lengths[starts], max_lengths[starts + 1]) == length - 1
        )
        slots, masks = _bloom_slots_and_masks(hashes[is_eligible], len(bloom))
        max_lengths[starts[is_eligible][bloom[slots] & masks == masks]] = length
    return words.spelled, np.bincount(words.texts, minlength=len(batch)), max_lengths


def _tokenize(batch: pa.RecordBatch) -> _TokenizedTexts:
    texts = batch["text"].cast(pa.large_binary())
    data = np.frombuffer(
        b"\n".join([b"", *texts.to_pylist(), b" " * 8]).translate(_NORMALIZATION_TABLE),
        np.uint8,
    )
    is_delimiter = data == ord("\n")
    in_word = ~is_delimiter & (data != ord(" "))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    offsets = np.searchsorted(starts, lengths_to_offsets(byte_lengths(texts) + 1))
    text_ids = offsets_to_segment_ids(offsets)

    lang_bytes, lang_offsets = to_bytes_and_offsets(batch["lang"])
    lang_hashes = hash_spans(
        np.append(lang_bytes, np.zeros(8, np.uint8)),
        lang_offsets[:-1],
        np.diff(lang_offsets),
    )[0]
    hashes = hash_spans(data, starts, lengths)[0] + splitmix64(~lang_hashes)[text_ids]
    text_hashes = splitmix64(
        np.diff(np.append(np.uint64(0), np.cumsum(hashes))[offsets])
    )
    segment_ids = np.searchsorted(np.flatnonzero(is_delimiter), starts)
    return _TokenizedTexts(
        to_binary_array(data[in_word], lengths_to_offsets(lengths)),
        hashes,
        segment_ids,
        text_ids,
        text_hashes,
    )


def _iter_phrase_hashes(
    words: _TokenizedTexts, max_words: int
) -> Iterable[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, start word indices, phrase hashes) for each phrase length from 2 to ``max_words``."""
    rolling_hashes = words.hashes
    for length in range(2, max_words + 1):
        rolling_hashes = splitmix64(
            rolling_hashes[:-1] * np.uint64(3) + words.hashes[length - 1 :]
        )
        starts = np.flatnonzero(
            words.pieces[: len(rolling_hashes)] == words.pieces[length - 1 :]
        )
        yield length, starts, rolling_hashes[starts]
