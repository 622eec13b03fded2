import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import replace_random_words, generate_text, table
from tillbook.llm.suffix_dedup import remove_repeated_passages


def brute_force_suffix_dedup(rows: list[tuple], length: int) -> Counter:
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window, expected = {}, Counter()
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    for doc_id, rank, data in docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        expected[
            doc_id,
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        ] += 1
    return expected


@pytest.mark.parametrize(
    ("length", "chunk_bytes", "hot_anchor"),
    [(50, 1 << 22, 20_000), (50, 20_000, 3), (17, 50_000, 9)],
)
def test_matches_brute_force(spark, length, chunk_bytes, hot_anchor):
    rng = random.Random(2)
    passage = generate_text(0, 40)
    long_text = generate_text(1, 20_000, "ös")
    rows = [
        (
            n,
            f"{generate_text(n, 8)}<{passage[n : n + 45 + n % 9]}>{generate_text(-n, n % 4)}",
        )
        for n in range(1, 60)
    ]
    rows += [
        (100 + n, replace_random_words(generate_text(2, 90, "ру"), n, 3))
        for n in range(20)
    ]
    rows += [(200 + n, "".join(rng.choices("ab", [15, 1], k=150))) for n in range(20)]
    rows += [
        (30, passage),
        (-5, long_text),
        (300, long_text[-70:]),
        (301, "x" * 5_000),
        (302, "x" * 50),
        (303, "x" * 49),
    ]
    rows += [
        (304, None),
        (305, ""),
        (None, passage),
        (None, generate_text(3, 30)),
        (None, generate_text(3, 30)),
    ]
    rows += [
        (306, generate_text(4, 30) * 2),
        (306, generate_text(4, 30) * 2),
        (307, passage[:25]),
        (308, passage[25:50]),
    ]
    result_rows = remove_repeated_passages(
        table(spark, rows), length, chunk_bytes, hot_anchor
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == brute_force_suffix_dedup(rows, length)


def test_preserves_all_copies_of_heavily_duplicated_row(spark):
    rows = [(1, generate_text(1, 30)), (2, generate_text(2, 30))] + [
        (None, f"{generate_text(1, 20)} {generate_text(3, 20)}")
    ] * 5_000
    result_rows = remove_repeated_passages(table(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == brute_force_suffix_dedup(rows, 50)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "short"), (2, generate_text(1, 30))]]
)
def test_preserves_text_without_repeated_passages(spark, rows):
    result_rows = remove_repeated_passages(table(spark, rows)).collect()
    assert sorted((row.doc_id, bytes(row.kept).decode()) for row in result_rows) == [
        (n, text or "") for n, text in rows
    ]
