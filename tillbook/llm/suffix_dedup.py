"""Exact substring deduplication across documents, using a partitioned suffix array.

Only the first ``length`` bytes of a suffix (its window) are compared. Equal windows have the same anchor, the
minimum hash of their shorter substrings (a minimizer), so the suffix array can be partitioned by anchor. Documents
are hash-partitioned into chunks of a few megabytes and processed in three stages:

1. Chunks report their anchors and are notified of those that occur more than once in the corpus. All other
   suffixes are already unique and do not need to be shuffled.
2. Adjacent windows usually share an anchor and are shuffled to their partition as one piece of text. Each partition
   sorts its suffixes by bucket-pointer refinement and reports which windows share a bucket with a window from an
   earlier document.
3. Chunks remove those windows.

Each chunk deduplicates its pieces before sending them. Windows with a hot anchor are sent individually and
partitioned by a hash of the whole window, so boilerplate does not cause skew. Hashes are only used for routing;
equality is always checked on the bytes.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_chunk_ranges,
    ranges,
    to_bytes_and_offsets,
    find_run_starts,
    count_unique,
)
from tillbook.llm.pieces import (
    DistinctPieces,
    Pieces,
    find_anchor_runs,
    covered_spans,
    gather_slices,
    window_hashes,
)
from tillbook.llm.suffix_sorting import sort_suffixes
from tillbook.operators.skew import hot_values_agg, shuffle_partitions

# Messages exchanged between stages: all records from one sender to one receiver are packed into one row.
MESSAGE_SCHEMA = "receiver int, sender int, records binary, payload binary"
ANCHOR_REPORT_DTYPE = np.dtype([("tag", "<u4")])
ANCHOR_NOTICE_DTYPE = np.dtype([("number", "<u4"), ("hot", "?")])
PIECE_DTYPE = np.dtype([("tag", "<u2"), ("windows", "u1"), ("doc_id", "<i8")])
REMOVAL_DTYPE = np.dtype([("number", "<u4"), ("removed", "<u4")])

NO_ID = np.iinfo(np.int64).max
# Anchors are much smaller than the text, so one counting task is enough for this many chunks.
CHUNKS_PER_COUNTER = 4
# Each partition is sorted in batches of about this size so that they fit in the CPU cache.
BATCH_BYTES = 1 << 15
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

_ROW_HASH = "hash(doc_id, text)"


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    chunk_bytes: int = 4 << 20,
    hot_anchor_threshold: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the remaining bytes (``kept``) for every row.

    Texts are treated as UTF-8 bytes. A byte is removed if it is part of a substring of ``length`` bytes that also
    occurs in a document with a smaller id. Matches are computed on the original input, and a span boundary may split
    a multi-byte character. Spans are maximal, zero-based ``[start, end)`` ranges. ``chunk_bytes`` controls task size
    and ``hot_anchor_threshold`` is the count at which an anchor is spread across partitions; neither affects the result.

    Null text is treated as empty, and null ids sort last. Matches within one text or between rows with the same id
    (including duplicate rows) are not removed. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    if length < 16:
        raise ValueError("length must be at least 16 bytes")
    texts = docs.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "CAST(coalesce(text, '') AS binary) AS text"
    )
    total_bytes_agg = F.zeroifnull(F.sum(F.length("text")))
    total_bytes, hot_row_hashes = texts.agg(
        total_bytes_agg, hot_values_agg(docs.sparkSession, _ROW_HASH)
    ).first()
    num_chunks = max(
        math.ceil(total_bytes / chunk_bytes), shuffle_partitions(docs.sparkSession)
    )
    texts = texts.withColumn("copies", F.lit(1).cast("long"))
    if hot_row_hashes:
        # Duplicate rows all hash to the same chunk, so collapse very frequent ones into a count to avoid skew.
        is_hot_row = F.expr(_ROW_HASH).isin(hot_row_hashes)
        hot_row_counts = texts.where(is_hot_row).groupBy("doc_id", "text").count()
        texts = texts.where(~is_hot_row).union(hot_row_counts)
    stages = _DedupStages(
        length,
        math.ceil(num_chunks / CHUNKS_PER_COUNTER),
        num_chunks,
        hot_anchor_threshold,
    )

    def group_by_chunk():
        # All three calls produce the same plan, so Spark shuffles the texts once and reuses the exchange.
        chunk_id = F.pmod(F.expr(_ROW_HASH), F.lit(num_chunks))
        return (
            texts.select(chunk_id.alias("chunk"), "*")
            .toDF("chunk", "doc_id", "text", "copies")
            .groupBy("chunk")
        )

    reports = group_by_chunk().applyInArrow(
        lambda chunk: stages.report_anchors(chunk), MESSAGE_SCHEMA
    )
    notices = reports.groupBy("receiver").applyInArrow(
        lambda messages: stages.count_anchors(messages), MESSAGE_SCHEMA
    )
    pieces = group_by_chunk().cogroup(notices.groupBy("receiver"))
    pieces = pieces.applyInArrow(
        lambda chunk, messages: stages.send_pieces(chunk, messages), MESSAGE_SCHEMA
    )
    removals = pieces.groupBy("receiver").applyInArrow(
        lambda messages: stages.judge_pieces(messages), MESSAGE_SCHEMA
    )
    responses = notices.withColumn("verdict", F.lit(False)).union(
        removals.withColumn("verdict", F.lit(True))
    )
    cogrouped = group_by_chunk().cogroup(responses.groupBy("receiver"))
    results = cogrouped.applyInArrow(
        lambda chunk, messages: stages.cut(chunk, messages),
        f"{RESULT_SCHEMA}, copies long",
    )
    return results.withColumn("copies", F.expr("explode(sequence(1, copies))")).drop(
        "copies"
    )


class _Chunk:
    """A chunk's documents in deterministic order, split into runs of windows with the same anchor."""

    def __init__(self, rows: pa.Table, length: int, num_counters: int):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["chunk"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.copies = rows["copies"]
        self.data, self.offsets = to_bytes_and_offsets(rows["text"])
        self.starts, self.windows, anchors = find_anchor_runs(
            self.data, self.offsets, length
        )
        # An anchor is identified by its address: the id of its counting task and a 32-bit tag within that task.
        self.addresses = (
            (anchors >> 32) % num_counters << 32 | anchors & 0xFFFFFFFF
        ).view(np.int64)


@dataclass(frozen=True)
class _DedupStages:
    """Task functions for the three stages. Responses refer to records by their index in the original message."""

    length: int
    counters: int
    parts: int
    hot_anchor: int

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, self.length, self.counters)
        addresses, counts = count_unique(chunk.addresses)
        # Approximate counts are sufficient, so encode each one as its base-2 logarithm in a single byte.
        log_counts = np.ceil(np.log2(counts)).astype(np.uint8)
        reports = _build_records(ANCHOR_REPORT_DTYPE, tag=addresses)
        return _pack_messages(
            chunk.number,
            addresses >> 32,
            reports,
            log_counts,
            np.arange(len(reports) + 1),
        )

    def count_anchors(self, messages: pa.Table) -> pa.Table:
        reports, senders, record_indices = _unpack_messages(
            messages, ANCHOR_REPORT_DTYPE
        )
        order = np.argsort(reports["tag"])
        run_starts = find_run_starts(reports["tag"][order])
        totals = np.add.reduceat(
            np.int64(1) << to_bytes_and_offsets(messages["payload"])[0][order],
            run_starts,
        )
        counts = np.empty(len(order), np.int64)
        counts[order] = np.repeat(totals, np.diff(run_starts, append=len(order)))
        shared = np.flatnonzero(counts > 1)
        notices = _build_records(
            ANCHOR_NOTICE_DTYPE,
            number=record_indices[shared],
            hot=counts[shared] >= self.hot_anchor,
        )
        return _pack_messages(messages["receiver"][0].as_py(), senders[shared], notices)

    def send_pieces(self, rows: pa.Table, notices: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, self.length, self.counters)
        outgoing = _OutgoingPieces(self, chunk, notices)
        pieces = outgoing.distinct.pieces.take(outgoing.order)
        records = _build_records(
            PIECE_DTYPE,
            tag=outgoing.routes[outgoing.order],
            windows=pieces.windows,
            doc_id=pieces.doc_ids,
        )
        return _pack_messages(
            chunk.number, outgoing.parts, records, *to_bytes_and_offsets(pieces.texts)
        )

    def judge_pieces(self, messages: pa.Table) -> pa.Table:
        records, senders, record_indices = _unpack_messages(messages, PIECE_DTYPE)
        window_counts = records["windows"].astype(np.int64)
        texts = to_binary_array(
            to_bytes_and_offsets(messages["payload"])[0],
            lengths_to_offsets(window_counts + self.length - 1),
        )
        distinct = DistinctPieces(
            Pieces(texts, window_counts, records["doc_id"].copy())
        )

        # Pieces with different tags have no window in common, so they can be sorted in separate batches.
        tags = records["tag"][distinct.examples]
        order = np.argsort(tags, kind="stable")
        bounds = np.append(find_run_starts(tags[order]), len(order))
        sizes = np.add.reduceat(
            distinct.pieces.windows[order] + self.length - 1, bounds[:-1]
        )
        removal_masks = np.zeros(len(order), np.int64)
        for start, end in iter_chunk_ranges(sizes, BATCH_BYTES):
            batch = order[bounds[start] : bounds[end]]
            removal_masks[batch] = self._seen_earlier(distinct.pieces.take(batch))

        removal_masks = distinct.spread(removal_masks)
        matched = np.flatnonzero(removal_masks)
        removals = _build_records(
            REMOVAL_DTYPE,
            number=record_indices[matched],
            removed=removal_masks[matched],
        )
        return _pack_messages(
            messages["receiver"][0].as_py(), senders[matched], removals
        )

    def cut(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, self.length, self.counters)
        is_removal = messages["verdict"].to_numpy().astype(bool)
        outgoing = _OutgoingPieces(self, chunk, messages.filter(~is_removal))
        starts, ends = covered_spans(
            outgoing.starts,
            outgoing.removed(messages.filter(is_removal)),
            chunk.offsets,
            self.length,
        )

        doc_indices = np.searchsorted(chunk.offsets, starts, "right") - 1
        spans = pa.StructArray.from_arrays(
            [starts - chunk.offsets[doc_indices], ends - chunk.offsets[doc_indices]],
            ["start", "end"],
        )
        span_offsets = np.searchsorted(doc_indices, np.arange(len(chunk.offsets)))
        segment_lengths = np.diff(
            np.concatenate(
                [[0], np.column_stack([starts, ends]).ravel(), [len(chunk.data)]]
            )
        )
        kept_bytes = chunk.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        return pa.table(
            {
                "doc_id": chunk.doc_ids,
                "n_bytes": np.diff(chunk.offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": to_binary_array(
                    kept_bytes,
                    chunk.offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
                "copies": chunk.copies,
            }
        )

    def _seen_earlier(self, pieces: Pieces) -> np.ndarray:
        """Return a bitmask per piece marking the windows that share a bucket with a suffix of an earlier document."""
        data, offsets = to_bytes_and_offsets(pieces.texts)
        _, pointers = sort_suffixes(data, self.length)
        window_offsets = lengths_to_offsets(pieces.windows)
        piece_indices = offsets_to_segment_ids(window_offsets)
        shifts = np.arange(len(piece_indices)) - window_offsets[piece_indices]
        buckets = pointers[offsets[piece_indices] + shifts]
        doc_ids = pieces.doc_ids[piece_indices]
        min_doc_ids = np.full(len(data), NO_ID)
        np.minimum.at(min_doc_ids, buckets, doc_ids)
        return np.add.reduceat(
            (min_doc_ids[buckets] < doc_ids).astype(np.int64) << shifts,
            window_offsets[:-1],
        )


class _OutgoingPieces:
    """The pieces a chunk sends. Fully determined by the chunk and its notices, so it is rebuilt to apply removals."""

    def __init__(self, steps: _DedupStages, chunk: _Chunk, messages: pa.Table):
        notices, counter_ids, _ = _unpack_messages(messages, ANCHOR_NOTICE_DTYPE)
        addresses, run_to_anchor = np.unique(chunk.addresses, return_inverse=True)
        shared_anchors = (
            np.searchsorted(addresses, counter_ids << 32) + notices["number"]
        )
        is_shared, is_hot = np.zeros((2, len(addresses)), bool)
        is_shared[shared_anchors], is_hot[shared_anchors] = True, notices["hot"]

        shared_runs = np.flatnonzero(is_shared[run_to_anchor])
        self.starts = chunk.starts[shared_runs]
        window_counts = chunk.windows[shared_runs]
        doc_ids = chunk.doc_ids.fill_null(NO_ID).to_numpy()[
            np.searchsorted(chunk.offsets, self.starts, "right") - 1
        ]
        self._runs = DistinctPieces(
            Pieces(
                gather_slices(
                    chunk.data, self.starts, window_counts + steps.length - 1
                ),
                window_counts,
                doc_ids,
            )
        )

        run_pieces = self._runs.pieces
        anchors = run_to_anchor[shared_runs[self._runs.examples]]
        split_counts = np.where(is_hot[anchors], run_pieces.windows, 1)
        self._source = offsets_to_segment_ids(lengths_to_offsets(split_counts))
        self._shifts = ranges(np.zeros_like(split_counts), split_counts)
        window_counts = (run_pieces.windows // split_counts)[self._source]
        data, offsets = to_bytes_and_offsets(run_pieces.texts)
        starts = offsets[self._source] + self._shifts
        texts = gather_slices(data, starts, window_counts + steps.length - 1)
        self.distinct = DistinctPieces(
            Pieces(texts, window_counts, run_pieces.doc_ids[self._source])
        )

        anchors = anchors[self._source[self.distinct.examples]]
        self.routes = addresses[anchors]
        is_hot_piece = is_hot[anchors]
        self.routes[is_hot_piece] = (
            window_hashes(
                data, starts[self.distinct.examples[is_hot_piece]], steps.length
            )
            >> 1
        )
        partition_ids = (self.routes >> 16) % steps.parts
        self.order = np.argsort(partition_ids, kind="stable")
        self.parts = partition_ids[self.order]

    def removed(self, messages: pa.Table) -> np.ndarray:
        """Decode removal messages into a bitmask of windows to remove for each run in ``starts``."""
        removals, partition_ids, _ = _unpack_messages(messages, REMOVAL_DTYPE)
        piece_masks = np.zeros(len(self.order), np.int64)
        piece_masks[
            self.order[np.searchsorted(self.parts, partition_ids) + removals["number"]]
        ] = removals["removed"]
        run_masks = np.zeros(len(self._runs.examples), np.int64)
        np.add.at(
            run_masks, self._source, self.distinct.spread(piece_masks) << self._shifts
        )
        return self._runs.spread(run_masks)


def _build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array of the given dtype. Integers are truncated to the low bits that fit their field."""
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _pack_messages(
    sender: int,
    receivers: np.ndarray,
    records: np.ndarray,
    payload: np.ndarray | None = None,
    payload_offsets: np.ndarray | None = None,
) -> pa.Table:
    """Pack records and their payload bytes into one message row per run of equal ``receivers``."""
    if payload is None:
        payload = np.empty(0, np.uint8)
        payload_offsets = np.zeros(len(records) + 1, np.int64)
    run_starts = find_run_starts(receivers)
    bounds = np.append(run_starts, len(receivers))
    return pa.table(
        {
            "receiver": receivers[run_starts].astype(np.int32),
            "sender": np.full(len(run_starts), sender, np.int32),
            "records": to_binary_array(records, bounds),
            "payload": to_binary_array(payload, payload_offsets[bounds]),
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the records of all messages, with each record's sender and its index within its message."""
    data, offsets = to_bytes_and_offsets(messages["records"])
    counts = np.diff(offsets) // dtype.itemsize
    senders = np.repeat(messages["sender"].to_numpy().astype(np.int64), counts)
    return data.view(dtype), senders, ranges(np.zeros_like(counts), counts)
