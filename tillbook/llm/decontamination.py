"""Detect benchmark passages in training documents with winnowing, using only Spark SQL functions.

Documents and benchmark items are hashed as word n-grams of size ``gram``, and the minimum hash in each sliding window
becomes a fingerprint. A shared passage that covers a full window has the same fingerprint at the same offset on both
sides, so there are no false negatives even though fewer than a third of the hashes are joined. Each candidate match is
then extended word by word in both directions, which also filters out hash collisions. See Schleimer et al.,
"Winnowing: Local Algorithms for Document Fingerprinting" (2003).

An item shorter than ``passage`` is treated as one window with one fingerprint. Documents hash n-grams of those lengths
only at words that could start a short item, so covering all lengths costs one extra lookup per word.

If the benchmark is too large to broadcast, document fingerprints are prefiltered with a bounded-size Bloom filter.
Only the few that pass are shuffled, and the join is salted to handle skew from frequently quoted passages.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import (
    split_ascii_words,
    broadcast_if_small,
    document_key,
    fits_broadcast,
)
from tillbook.operators.skew import hot_keys, salted_join
from tillbook.storage import checkpoint

# Number of hash buckets for the first word of short items. Each bucket stores the lengths of its items.
PREFIX_BUCKETS = 1 << 14
# Maximum number of 64-bit Bloom filter slots. The false positive rate is 1-2% at five million fingerprints.
FILTER_SLOTS = 1 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, passage: int = 10, gram: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``spans`` that overlap ``benchmark``, and matching ``item_ids``.

    Matching is ASCII case-insensitive. A word matches if it is part of ``passage`` consecutive words that also occur
    in an item, or of a full copy of a shorter item. Spans are maximal ranges of matched words, given as ``start``
    (zero-based) and ``end`` (exclusive). Item ids are distinct, sorted strings. Documents are scanned once, in full.

    Null and empty texts have no words. Items with a null id still match but are omitted from ``item_ids``. Duplicate
    items count once; duplicate documents and documents with null ids are preserved. Other columns are ignored. An
    empty benchmark produces no matches, and empty ``docs`` produces an empty result.
    """
    matches = _find_benchmark_matches(docs, benchmark, passage, gram)
    # Merge overlapping intervals: with starts and ends sorted separately, a span ends where next start > current end.
    gaps = "filter(sequence(0, size(starts)), i -> coalesce(get(starts, i) > get(ends, i - 1), true))"
    spans = "transform(slice(gaps, 2, size(gaps)), (gap, n) -> struct(starts[gaps[n]] AS start, ends[gap - 1] AS end))"
    return (
        matches.withColumns(
            {"starts": F.sort_array("hits.start"), "ends": F.sort_array("hits.end")}
        )
        .withColumn("gaps", F.expr(gaps))
        .withColumn("spans", F.expr(spans))
        .withColumn("copy", F.expr("explode(sequence(1, copies))"))
        .select("key.doc_id", "n_words", "spans", "item_ids")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, passage: int = 10, gram: int = 5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` reports no matches."""
    contaminated_keys = (
        _find_benchmark_matches(docs, benchmark, passage, gram)
        .where("size(hits) > 0")
        .select("key")
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "key", "left_anti"
    ).select("row.*")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, passage: int, gram: int
) -> DataFrame:
    """Return ``key``, ``n_words``, ``copies``, verified ``hits`` and ``item_ids`` for each distinct document."""
    if not 1 <= gram <= passage:
        raise ValueError("gram must be between 1 and passage")
    items = benchmark.select(F.col("item_id").cast("string"), _words_column())
    short_items = items.where(f"size(words) BETWEEN 1 AND {passage - 1}")
    lengths_by_bucket = dict(
        short_items.groupBy(F.expr(_prefix_bucket_expr("words[0]")))
        .agg(F.collect_set(F.size("words")))
        .collect()
    )

    short_fingerprints = short_items.selectExpr(
        "*", "xxhash64(words) AS fingerprint", "0 AS at", "size(words) AS length"
    )
    winnowed = (
        _winnow_fingerprints(items, passage, gram).where("at >= 0").drop("n_words")
    )
    item_fingerprints = _with_context(
        winnowed.unionByName(short_fingerprints), passage - gram
    )
    item_fingerprints = item_fingerprints.selectExpr(
        "fingerprint",
        "item_id",
        "length AS needed",
        "before AS item_before",
        "onward AS item_onward",
    )
    item_fingerprints = checkpoint(item_fingerprints.distinct())
    row_bytes = F.expr(
        "512 + octet_length(concat_ws('', item_id, item_before, item_onward))"
    )

    doc_fingerprints = _winnow_fingerprints(
        docs.select(document_key().alias("key"), _words_column()),
        passage,
        gram,
        lengths_by_bucket,
    )
    if fits_broadcast(item_fingerprints, row_bytes):
        joined = _with_context(doc_fingerprints, passage - gram).join(
            F.broadcast(item_fingerprints), "fingerprint", "left"
        )
    else:
        candidates = checkpoint(
            _with_context(
                _prefilter_fingerprints(doc_fingerprints, item_fingerprints),
                passage - gram,
            )
        )
        skewed_keys = hot_keys(candidates, "fingerprint")["fingerprint"]
        joined = salted_join(
            candidates,
            item_fingerprints.hint("merge"),
            ["fingerprint"],
            skewed_keys,
            spread_by="key",
            how="left",
        )
    extended = joined.where("at < 0 OR length = needed").select(
        "key",
        "n_words",
        "at",
        "needed",
        "item_id",
        _common_prefix_length("reverse(before)", "reverse(item_before)").alias("back"),
        _common_prefix_length("onward", "item_onward").alias("forth"),
    )
    # Filter inside the aggregates: Catalyst would combine a second filter with the first and compute the context
    # for every fingerprint.
    return extended.groupBy("key", "n_words").agg(
        F.expr("count_if(at < 0) AS copies"),
        F.expr(
            "collect_set(if(back + forth >= needed, struct(at - back AS start, at + forth AS end), NULL)) AS hits"
        ),
        F.expr(
            "sort_array(collect_set(if(back + forth >= needed, item_id, NULL))) AS item_ids"
        ),
    )


def _prefilter_fingerprints(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Keep rows whose fingerprint is null or in ``item_fingerprints``, plus a few Bloom filter false positives."""
    # A fingerprint is the minimum of several hashes, so only its low bits are uniformly distributed.
    slot = F.pmod(F.shiftright("fingerprint", 18), F.lit(FILTER_SLOTS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = item_fingerprints.groupBy(slot.alias("slot")).agg(
        F.bit_or(mask).alias("set_bits")
    )
    joined = doc_fingerprints.withColumn("slot", slot).join(
        F.broadcast(bloom_filter), "slot", "left"
    )
    return joined.where(
        F.isnull("fingerprint") | (F.col("set_bits").bitwiseAND(mask) == mask)
    ).drop("slot", "set_bits")


def _with_context(fingerprints: DataFrame, max_lookback: int) -> DataFrame:
    """Replace ``words`` with the context a passage can cover, split at the fingerprint into ``before``/``onward``."""
    return (
        fingerprints.withColumn(
            "reach", F.expr(f"greatest(least(at, {max_lookback}), 0)")
        )
        .withColumn(
            "before", F.expr("slice(words, greatest(at, 0) - reach + 1, reach)")
        )
        .withColumn("onward", F.expr("slice(words, greatest(at, 0) + 1, length)"))
        .drop("words", "reach")
    )


def _words_column() -> Column:
    return split_ascii_words("text").alias("words")


def _prefix_bucket_expr(word_expr: str) -> str:
    return f"int(xxhash64({word_expr}) & {PREFIX_BUCKETS - 1})"


def _winnow_fingerprints(
    texts: DataFrame,
    passage: int,
    gram: int,
    lengths_by_bucket: dict[int, list[int]] | None = None,
) -> DataFrame:
    """Winnow ``words`` into fingerprints, each with its word offset (``at``) and required match ``length``.

    If a word's prefix bucket is in ``lengths_by_bucket``, n-grams of those lengths starting at that word are also
    fingerprinted. Each text also emits a sentinel row with offset -1 and a null fingerprint, so that texts without
    matches are preserved.
    """
    ngram = ", ".join(["word", *(f"words[i + {offset}]" for offset in range(1, gram))])
    hashes = f"transform(slice(words, 1, greatest(size(words) - {gram - 1}, 0)), (word, i) -> xxhash64({ngram}))"
    window = [
        f"get(hashes, start + {offset})" for offset in range(-1, passage - gram + 1)
    ]
    current_min, previous_min = (
        f"least({', '.join(exprs)}, NULL)" for exprs in (window[1:], window[:-1])
    )
    argmin_cases = " ".join(
        f"WHEN {hash_expr} THEN start + {offset}"
        for offset, hash_expr in enumerate(window[1:])
    )
    # Emit a new fingerprint only when the minimum changes or the previously selected hash has just left the window.
    is_new = f"start = 0 OR fingerprint <> {previous_min} OR fingerprint = {window[0]}"
    # Non-negative starts are window offsets. Starts -2, -3, ... encode individual words at offsets 0, 1, ...
    starts = f"sequence({'-1 - n_words' if lengths_by_bucket else -1}, greatest(n_words - {passage}, -1))"
    fingerprints = (
        texts.withColumns({"n_words": F.size("words"), "hashes": F.expr(hashes)})
        .withColumn("start", F.expr(f"explode({starts})"))
        .withColumn("fingerprint", F.expr(f"if(start >= 0, {current_min}, NULL)"))
        .where(f"start < 0 OR {is_new}")
        .withColumn(
            "at",
            F.expr(f"if(start < 0, -2 - start, CASE fingerprint {argmin_cases} END)"),
        )
        .drop("hashes")
    )
    if not lengths_by_bucket:
        return fingerprints.withColumn("length", F.lit(passage)).drop("start")
    lengths_json = json.dumps(
        [lengths_by_bucket.get(bucket, []) for bucket in range(PREFIX_BUCKETS)],
        separators=(",", ":"),
    )
    lengths = F.from_json(F.lit(lengths_json), "array<array<int>>")[
        F.expr(_prefix_bucket_expr("words[at]"))
    ]
    return (
        fingerprints.withColumn(
            "length",
            F.explode(F.when(F.col("start") < -1, lengths).otherwise(F.lit([passage]))),
        )
        .withColumn(
            "fingerprint",
            F.expr(
                "if(start < -1, xxhash64(slice(words, at + 1, length)), fingerprint)"
            ),
        )
        .drop("start")
    )


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    equal_flags = f"zip_with({left}, {right}, (a, b) -> a <=> b)"
    return F.expr(
        f"CAST(array_position(array_append({equal_flags}, false), false) - 1 AS int)"
    )
