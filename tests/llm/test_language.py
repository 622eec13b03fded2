import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, table
from tests.support import values
from tillbook.llm.corpus import read_table
from tillbook.llm.jobs import document_languages
from tillbook.llm.language import (
    drop_unidentified,
    identify_language,
    train_language_model,
)

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on two languages, one of which is written in two scripts."""
    rows = [(n, generate_text(n, 5 + n, "ka"), "one") for n in range(40)]
    rows += [
        (n, generate_text(n, 5 + n, script), "two")
        for n in range(20)
        for script in ("ös", "ру")
    ]
    rows += [(1, None, "one"), (2, "123", "digits"), (3, "no label", None)]
    return train_language_model(table(spark, rows, SCHEMA))


def test_learns_one_centroid_per_script(spark, model):
    docs = table(
        spark,
        [(1, generate_text(77, 200, "ös")), (2, generate_text(77, 200, "ру").upper())],
    )
    for language, score in values(identify_language(docs, model), "lang_pred", "score"):
        assert language == "two" and 0.85 < score <= 1


def test_handles_edge_cases_and_unknown_languages(spark, model):
    mixed_language_text = (
        generate_text(1, 500, "ka") + " " + generate_text(1, 100_000, "ös")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34"),
        (4, "jumpy vixens quip mopey " * 20),
        (5, mixed_language_text),
    ]
    rows += [(None, generate_text(5, 9))] * 2
    actual = values(
        identify_language(table(spark, rows), model),
        "doc_id",
        "lang_pred",
        "rejected",
        "score",
    )
    assert actual[:3] == [(1, "und", True, 0), (2, "und", True, 0), (3, "und", True, 0)]
    assert actual[3][1] in ("one", "two") and actual[3][2]
    assert [row[:3] for row in actual[4:]] == [
        (5, "two", False),
        (None, "one", False),
        (None, "one", False),
    ]


def test_filter_drops_rejected_rows_and_fills_missing_languages(spark, model):
    docs = table(
        spark,
        [
            (1, generate_text(90, 30), None),
            (2, generate_text(91, 30), "given"),
            (3, "?!", "one"),
        ],
        SCHEMA,
    )
    filtered_df = drop_unidentified(docs, model)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "lang", "score") == [
        (1, "one", "extra"),
        (2, "given", "extra"),
    ]


def test_learns_large_script_and_heavily_duplicated_language_and_rejects_unknown_languages(
    spark,
):
    def generate_cjk_text(seed: int, first_code_point: int = 0x4E00) -> str:
        rng = random.Random(seed)
        return "".join(
            chr(first_code_point + rng.randrange(3_000))
            for _ in range(rng.randint(10, 400))
        )

    def generate_rows(seeds: range) -> list[tuple]:
        rows = [
            (n, generate_text(n, 5 + n % 90, language), language)
            for n in seeds
            for language in ("ka", "ös")
        ]
        return rows + [(n, generate_cjk_text(n), "signs") for n in seeds]

    model = train_language_model(
        table(
            spark,
            generate_rows(range(60)) + [(0, generate_text(0, 3, "ös"), "ös")] * 60_000,
            SCHEMA,
        )
    )
    predictions_df = identify_language(
        table(spark, generate_rows(range(100, 300)), SCHEMA), model
    )
    recall_df = predictions_df.groupBy("lang").agg(
        F.expr("avg(int(lang_pred = lang AND NOT rejected))")
    )
    assert [recall >= 0.95 for _, recall in values(recall_df)] == [True] * 3
    unknown_df = table(
        spark,
        [
            (n, text)
            for n in range(20)
            for text in (generate_text(n, 80, "ру"), generate_cjk_text(n, 0xAC00) * 3)
        ],
    )
    assert identify_language(unknown_df, model).where("NOT rejected").isEmpty()


def test_scores_match_brute_force_cosine_similarity_and_ties_break_alphabetically(
    spark,
):
    examples = {"b": "kaki kuta", "a": "kaki kuta", "c": "Ösch, berkaki!"}

    def count_trigrams(text: str) -> Counter:
        return Counter(
            f" {word} "[n : n + 3]
            for word in re.findall(r"\w+", text.lower())
            for n in range(len(word))
        )

    def compute_tfidf(text: str) -> dict:
        doc_freq = Counter(
            gram for example in examples.values() for gram in count_trigrams(example)
        )
        weights = {
            gram: count**0.5 * (1 + np.log(4 / (1 + doc_freq[gram])))
            for gram, count in count_trigrams(text).items()
        }
        return {
            gram: weight / np.linalg.norm(list(weights.values()))
            for gram, weight in weights.items()
        }

    def cosine_similarity(text: str, language: str) -> float:
        return sum(
            weight * compute_tfidf(examples[language]).get(gram, 0)
            for gram, weight in compute_tfidf(text).items()
        )

    model = train_language_model(
        table(
            spark, [(0, text, language) for language, text in examples.items()], SCHEMA
        )
    )
    expected_languages = {"kaki kaki zu": "a", "ösch ber": "c"}
    actual = values(
        identify_language(table(spark, list(enumerate(expected_languages))), model),
        "text",
        "lang_pred",
        "score",
    )
    assert actual == [
        (text, name, pytest.approx(cosine_similarity(text, name), abs=1e-5))
        for text, name in expected_languages.items()
    ]


def test_empty_tables(spark, model):
    assert identify_language(table(spark, []), model).count() == 0
    untrained_model = train_language_model(table(spark, [], SCHEMA))
    assert values(
        identify_language(table(spark, [(1, "text")]), untrained_model),
        "lang_pred",
        "rejected",
    ) == [("und", True)]


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    metrics = F.expr("avg(int(lang = lang_pred))"), F.expr("avg(int(rejected))")
    accuracy, rejection_rate = predictions_df.where("held_out").agg(*metrics).first()
    assert accuracy >= 0.98 and rejection_rate <= 0.04
