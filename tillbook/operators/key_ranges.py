"""Summarise a key set of any size as a few covering ranges for predicate pushdown.

IDs are assigned in time order, so those referenced in one month are clustered. Filtering on their ranges
lets a scan of the referenced table skip most row groups, and keeps the remaining history out of the
join's shuffle. Scattered IDs only make the ranges wider.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 16
# IDs are bucketed on a log scale, so a large outlier costs one range and there are at most 63 * 512 buckets.
GROUPS_PER_DOUBLING = 512
# Document numbers increase within each series. These cap the series tracked and the ranges they are merged into.
MAX_SERIES = 4_096
MAX_NUMBER_RANGES = 256

_LEADING_BITS = GROUPS_PER_DOUBLING.bit_length()


def key_range_filter(column: str, keys_df: DataFrame) -> Column:
    """Build a range predicate that matches every key in the single-column ``keys_df``, and possibly values between."""
    return in_ranges(column, key_ranges(keys_df))


def in_ranges(column: str, ranges: Iterable[tuple[int, int]]) -> Column:
    """Build a predicate that matches IDs in any of the inclusive ranges."""
    return F.expr(
        " OR ".join(f"{column} BETWEEN {low}L AND {high}L" for low, high in ranges)
        or "false"
    )


def key_ranges(keys_df: DataFrame) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` inclusive ranges covering the non-null keys in the single-column ``keys_df``."""
    buckets_df = (
        keys_df.toDF("key")
        .where("key IS NOT NULL")
        .groupBy(F.expr(f"floor(log2(greatest(key, 1)) * {GROUPS_PER_DOUBLING})"))
        .agg(F.expr("min(key) AS low"), F.expr("max(key) AS high"))
    )
    return _merge_closest_spans(
        sorted((bucket.low, bucket.high) for bucket in buckets_df.collect())
    )


def key_ranges_by_label(keys_df: DataFrame) -> dict[str, list[tuple[int, int]]]:
    """Compute ``key_ranges`` per label in one pass over (label, key) rows, ignoring rows that contain a null."""
    buckets_df = (
        keys_df.toDF("label", "key")
        .dropna()
        .groupBy(
            "label", F.expr(f"floor(log2(greatest(key, 1)) * {GROUPS_PER_DOUBLING})")
        )
        .agg(F.expr("min(key) AS low"), F.expr("max(key) AS high"))
    )
    spans_by_label = defaultdict(list)
    for bucket in buckets_df.collect():
        spans_by_label[bucket.label].append((bucket.low, bucket.high))
    return {
        label: _merge_closest_spans(sorted(spans))
        for label, spans in spans_by_label.items()
    }


def key_buckets(column: str) -> Column:
    """Build an aggregate that lets ``bucket_ranges`` approximate ``key_ranges`` without a shuffle.

    IDs with the same leading bits share a bucket, and all negative IDs share one. ``cells`` lists the buckets.
    """
    trailing_bits_sql = f"greatest(length(bin({column})) - {_LEADING_BITS}, 0)"
    bucket_sql = f"if({column} < 0, -1, shiftleft(shiftright({column}, {trailing_bits_sql}), {trailing_bits_sql}))"
    return F.expr(
        f"struct(min({column}) AS least, max({column}) AS greatest, collect_set({bucket_sql}) AS cells)"
    )


def bucket_ranges(least: int, greatest: int, cells: list[int]) -> list[tuple[int, int]]:
    """Convert the fields of a ``key_buckets`` struct into at most ``MAX_RANGES`` ranges covering its IDs."""

    def get_bounds(bucket: int) -> tuple[int, int]:
        bucket_end = bucket + (1 << max(bucket.bit_length() - _LEADING_BITS, 0)) - 1
        return least if bucket < 0 else max(bucket, least), min(bucket_end, greatest)

    return _merge_closest_spans([get_bounds(bucket) for bucket in sorted(cells)])


def merge_ranges(ranges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge the given ranges into at most ``MAX_RANGES`` ranges that cover them all."""
    disjoint_ranges: list[tuple[int, int]] = []
    for low, high in sorted(map(tuple, ranges)):
        if disjoint_ranges and low <= disjoint_ranges[-1][1] + 1:
            disjoint_ranges[-1] = disjoint_ranges[-1][0], max(
                disjoint_ranges[-1][1], high
            )
        else:
            disjoint_ranges.append((low, high))
    return _merge_closest_spans(disjoint_ranges)


def document_number_filter(column: str, numbers_df: DataFrame) -> Column:
    """Build the equivalent of ``key_range_filter`` for document numbers (a series prefix followed by a counter)."""
    series_df = (
        numbers_df.toDF("number")
        .where("number IS NOT NULL")
        .groupBy(F.expr("trim(TRAILING '0123456789' FROM number)"))
        .agg(F.expr("hex(min(number)) AS low"), F.expr("hex(max(number)) AS high"))
    )
    spans = series_df.orderBy("low").limit(MAX_SERIES).collect()
    chunk_size = len(spans) // MAX_NUMBER_RANGES + 1
    chunks = (
        spans[start : start + chunk_size] for start in range(0, len(spans), chunk_size)
    )
    predicates = [
        f"{column} BETWEEN string(X'{chunk[0].low}') AND string(X'{max(span.high for span in chunk)}')"
        for chunk in chunks
    ]
    if len(spans) == MAX_SERIES:
        predicates.append(f"{column} >= string(X'{spans[-1].low}')")
    return F.expr(" OR ".join(predicates) or "false")


def _merge_closest_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted spans into at most ``MAX_RANGES`` ranges, splitting only at the widest gaps."""
    if not spans:
        return []
    widest_gaps_first = sorted(
        range(1, len(spans)), key=lambda index: spans[index - 1][1] - spans[index][0]
    )
    split_points = [0, *sorted(widest_gaps_first[: MAX_RANGES - 1]), len(spans)]
    return [
        (spans[start][0], spans[stop - 1][1]) for start, stop in pairwise(split_points)
    ]
