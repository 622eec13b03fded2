import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, run_reference_sql, table
from tests.support import assert_same_rows, settings, values
from tillbook.llm import corpus, decontamination
from tillbook.llm.decontamination import drop_contaminated, find_contamination
from tillbook.llm.jobs import benchmark_overlap

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    doc_words = split_words(text)
    matched = set()
    item_ids = set()
    for item_id, item in items:
        size = min(len(item := split_words(item)), 10)
        ngrams = {
            tuple(item[start : start + size])
            for start in range(len(item) - size + 1)
            if size
        }
        for start in range(len(doc_words) - size + 1):
            if tuple(doc_words[start : start + size]) in ngrams:
                matched.update(range(start, start + size))
                item_ids.update([] if item_id is None else [str(item_id)])
    starts = sorted(n for n in matched if n - 1 not in matched)
    ends = sorted(n + 1 for n in matched if n + 1 not in matched)
    return len(doc_words), tuple(zip(starts, ends)), tuple(sorted(item_ids))


@pytest.mark.parametrize(
    ("broadcast_bytes", "filter_slots"),
    [(corpus.MAX_BROADCAST_BYTES, 1), (-1, decontamination.FILTER_SLOTS), (-1, 1)],
    ids=["broadcast", "sparse filter", "full filter"],
)
def test_contamination_matches_brute_force(
    spark, monkeypatch, broadcast_bytes, filter_slots
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(decontamination, "FILTER_SLOTS", filter_slots)
    rng = random.Random(1)
    item_words = generate_text(1, 30).split()

    def make_repetitive_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "b"], [3, 1], k=n_words))

    items = [
        (9, " ".join(item_words)),
        (10, " ".join(item_words[5:20])),
        (10, " ".join(item_words[5:20])),
        (None, generate_text(2, 12)),
    ]
    items += [
        (11, "Écho"),
        (12, "two words"),
        (13, generate_text(3, 7)),
        (14, None),
        (15, "..."),
        (16, "a " * 14),
    ]
    items += [(20 + n, make_repetitive_text(9 + n)) for n in range(6)]
    rows = [
        (
            n,
            f"{generate_text(n + 9, n % 7)} {' '.join(item_words[n % 20 :][: 9 + n % 3])} end",
        )
        for n in range(60)
    ]
    rows += [(100 + n, make_repetitive_text(n)) for n in range(50)]
    rows += [
        (200, None),
        (201, ""),
        (None, "TWO,\nwords_two words"),
        (202, "écho"),
        (203, "ÉCHO"),
        (203, "ÉCHO"),
    ]
    rows += [
        (204, generate_text(2, 12)),
        (205, generate_text(3, 6)),
        (206, f"{generate_text(4, 8_000)} {generate_text(3, 7)}"),
    ]
    result_rows = find_contamination(
        table(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, tuple(map(tuple, row.spans)), tuple(row.item_ids))
        for row in result_rows
    )
    assert actual == Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )


def test_clean_fingerprints_are_not_shuffled_and_hot_key_is_salted(spark, monkeypatch):
    joined_dfs = []
    original_join = decontamination.salted_join

    def spy_salted_join(*args, **kwargs):
        joined_dfs.append(original_join(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(decontamination, "salted_join", spy_salted_join)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)
    passage = "same " * 10
    docs = table(
        spark, [(n, f"{generate_text(n, 60)} {passage * (n % 2)}") for n in range(800)]
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        assert (
            find_contamination(docs, table(spark, [(1, passage)], BENCHMARK_SCHEMA))
            .where("size(spans) = 1")
            .count()
            == 400
        )
        partition_sizes = Counter(
            row.task
            for row in joined_dfs[0]
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert partition_sizes.total() == 800 + 400 and max(partition_sizes.values()) < 250


@pytest.mark.parametrize("broadcast_bytes", [corpus.MAX_BROADCAST_BYTES, -1])
def test_keeps_clean_rows_that_share_id_with_contaminated_row(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs = table(
        spark,
        [
            (1, generate_text(1, 12)),
            (1, "clean"),
            (None, generate_text(1, 12)),
            (None, None),
            (2, ""),
            (2, ""),
        ],
    )
    clean_df = drop_contaminated(
        docs, table(spark, [(1, generate_text(1, 20))], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (2, ""),
        (2, ""),
        (None, None),
    ]


def test_empty_tables(spark):
    assert values(
        find_contamination(
            table(spark, [(1, "a b")]), table(spark, [], BENCHMARK_SCHEMA)
        )
    ) == [(1, 2, [], [])]
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a b")], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        benchmark_overlap(spark, sample_dir),
        run_reference_sql(sample_dir, "benchmark_overlap"),
    )
