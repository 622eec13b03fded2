import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import generate_text, run_reference_sql, table
from tests.support import assert_same_rows, values
from tillbook.llm import phrase_counts
from tillbook.llm.collocations import mine_collocations, score_phrases
from tillbook.llm.jobs import phrase_collocations
from tillbook.llm.phrase_counts import frequent_phrases
from tillbook.operators.literals import literal_table

SCHEMA = "doc_id long, text string, lang string"


def generate_corpus_rows() -> list[tuple]:
    """Generate texts from a small vocabulary, so that many phrases are near the minimum count threshold."""
    rng = random.Random(0)
    vocabulary = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "x-y",
        "\0",
        "\xa0",
        "￮",
        "🙂",
        "seventeen_letters",
        "seventeen_letterz",
    ]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\v", "?!"]

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice(vocabulary[: rng.randint(2, 12)]) + rng.choice(separators)
            for _ in range(n_words)
        )

    rows = [
        (n, make_text(n % 60), ["xx", "yy", None, "und"][n % 4]) for n in range(400)
    ]
    rows += [(None, "new york city", "xx")] * 10 + [
        (n, f"New York {n}", "xx") for n in range(10)
    ]
    rows += [
        (n, "san luis obispo" if n < 10 else f"san luis {n}", "xx") for n in range(21)
    ]
    rows += [
        (1, None, "xx"),
        (2, "", "silent"),
        (3, "ha " * 12, "zz"),
        (4, "nine times. " * 9, "zz"),
    ]
    return [*rows, (5, make_text(150_000) + ". the end" * 10, "yy")]


def brute_force_phrase_counts(rows: list[tuple]) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", segment)
            counts[lang or "und", ""] += len(words)
            for size in (1, 2, 3):
                ngrams = (
                    words[start : start + size]
                    for start in range(len(words) - size + 1)
                )
                counts.update(
                    (lang or "und", b" ".join(ngram).decode()) for ngram in ngrams
                )
    return Counter({key: count for key, count in counts.items() if count >= 10})


@pytest.mark.parametrize(
    ("shards", "chunk_bytes", "fan_out", "slots"),
    [
        (3, 8 << 20, 256, 1 << 23),
        (1, 5_000, 6, 1 << 23),
        (7, 100_000, 256, 2),
        (20, 100_000, 2, 1 << 23),
    ],
    ids=["defaults", "one shard in three hops", "crowded filter", "support of one"],
)
def test_phrase_counts_match_brute_force(
    spark, monkeypatch, shards, chunk_bytes, fan_out, slots
):
    monkeypatch.setattr(phrase_counts, "FAN_OUT", fan_out)
    monkeypatch.setattr(phrase_counts, "MAX_FILTER_SLOTS", slots)
    rows = generate_corpus_rows()
    result_df = frequent_phrases(
        table(spark, rows, SCHEMA).repartition(5),
        shards=shards,
        chunk_bytes=chunk_bytes,
    )
    assert values(result_df) == sorted(
        (*key, count) for key, count in brute_force_phrase_counts(rows).items()
    )


def test_ranking_matches_brute_force(spark):
    rows, entries_by_lang = generate_corpus_rows(), {}
    counts = brute_force_phrase_counts(rows)
    for (lang, phrase), count in counts.items():
        words = phrase.split(" ")
        superphrase_counts = (
            counts[lang, other]
            for _, other in counts
            if other != phrase and f" {phrase} " in f" {other} "
        )
        if len(words) > 1 and 2 * max(superphrase_counts, default=0) < count:
            split_counts = [
                [counts[lang, " ".join(part)] for part in (words[:k], words[k:])]
                for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (10**6 * count**2 // (x * y), k, x, y)
                for k, (x, y) in enumerate(split_counts)
            )
            entries_by_lang.setdefault(lang, []).append(
                (phrase, count, left, right, counts[lang, ""], score)
            )
    expected = [
        (lang, rank, *entry)
        for lang, entries in sorted(entries_by_lang.items())
        for rank, entry in enumerate(
            sorted(entries, key=lambda e: (-e[-1], -e[1], e[0].encode()))[:300], 1
        )
    ]
    assert values(mine_collocations(table(spark, rows, SCHEMA), top=300)) == expected
    phrases = {row[2] for row in expected}
    assert {"new york city", "san luis", "ha ha ha", "the end"} <= phrases and not {
        "new york",
        "nine times",
    } & phrases


def test_first_pass_prunes_infrequent_candidates(spark):
    rows = [(n, f"{generate_text(n, 200)} ever again", "xx") for n in range(50)]
    candidates_df = phrase_counts._find_local_candidates(
        table(spark, rows, SCHEMA).select("lang", "text"), 4, 3, 3, 1 << 20
    )
    assert candidates_df.count() == 1


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large = 10**15
    counts = {
        "a b c": large - 1,
        "a": 4 * large,
        "b c": 3 * large,
        "a b": 3 * large,
        "c": 4 * large + 1,
        "b": 3 * large,
    }
    counts |= {"x y": large - 1, "x": large, "y": large - 1}
    counts_df = literal_table(
        spark,
        [("xx", *item) for item in counts.items()],
        "lang string, phrase string, count long",
    )
    scored = {phrase: rest for _, phrase, _, *rest in values(score_phrases(counts_df))}
    assert (
        scored["a b c"] == [4 * large, 3 * large, 83_333]
        and scored["x y"][2] == 999_999
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "word", "xx")]], ids=["no rows", "no phrases"]
)
def test_input_without_phrases_returns_no_rows(spark, rows):
    assert mine_collocations(table(spark, rows, SCHEMA)).count() == 0


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        phrase_collocations(spark, sample_dir),
        run_reference_sql(sample_dir, "phrase_collocations"),
    )
