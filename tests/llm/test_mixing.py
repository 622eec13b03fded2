import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, table
from tests.support import assert_same_rows, settings, values
from tillbook.llm import corpus
from tillbook.llm.jobs import source_mixture
from tillbook.llm.mixing import (
    MixtureConfig,
    add_sampling_columns,
    rake_probabilities,
    sample_mixture,
)

SCHEMA = "doc_id long, text string, source string, lang string, subject string"


def test_source_language_and_topic_margins_match_targets(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_text(n, rng.randint(2, 12)),
            rng.choice([*"aaaabb", None, "spam"]),
            rng.choice("xxy"),
            rng.choice("ppqr"),
        )
        for n in range(6_000)
    ]
    targets = {"source": {"a": 0.4, "b": 0.4, None: 0.2}, "lang": {"x": 0.5, "y": 0.5}}
    config = MixtureConfig(**targets, topic=0, token_share=0.3, topic_column="subject")
    result_df = add_sampling_columns(table(spark, rows, SCHEMA), config).checkpoint()
    token_budget = 0.3 * sum(len(row[1].split()) for row in rows)
    for margin, shares in (targets | {"topic": dict.fromkeys("pqr", 1 / 3)}).items():
        token_sums = F.expr("sum(n_tokens * probability)"), F.expr(
            "sum(n_tokens * int(sampled))"
        )
        for value, expected_tokens, sampled_tokens in (
            result_df.groupBy(margin).agg(*token_sums).collect()
        ):
            assert expected_tokens / token_budget == pytest.approx(
                shares.get(value, 0), abs=1e-5
            )
            assert sampled_tokens / token_budget == pytest.approx(
                shares.get(value, 0), abs=0.03
            )


def test_fully_samples_small_source_and_redistributes_shortfall(spark):
    rows = [
        (n, "one two", "scarce" if n < 10 else "ample", "x", None) for n in range(100)
    ]
    result_df = add_sampling_columns(
        table(spark, rows, SCHEMA), MixtureConfig(source=0, token_share=0.55)
    )
    assert dict(values(result_df, "source", "probability")) == pytest.approx(
        {"scarce": 1, "ample": 0.5}
    )


def test_sampling_is_deterministic_and_handles_edge_case_rows(spark):
    rows = [(n, generate_text(n, 30), "a", "x", None) for n in range(200)]
    rows += [
        (300, None, "a", "x", None),
        (301, "", "a", "x", None),
        (302, generate_text(0, 100_000), "a", "x", None),
    ]
    docs = table(
        spark, rows + [(None, "keyword other keyword", None, None, None)] * 2, SCHEMA
    )
    result_rows = values(
        add_sampling_columns(docs, MixtureConfig(1, 1, 1)),
        "doc_id",
        "n_tokens",
        "probability",
        "sampled",
    )
    assert result_rows[200:202] == [(300, 0, 0, False), (301, 0, 0, False)]
    assert (
        result_rows[202][1:3] == (100_000, pytest.approx(0.5))
        and result_rows[203] == result_rows[204]
    )
    sample_df = sample_mixture(docs.repartition(3), MixtureConfig(1, 1, 1))
    assert sample_df.columns == docs.columns
    assert values(sample_df, "doc_id") == [row[:1] for row in result_rows if row[3]]


def test_large_cell_does_not_skew_join_when_broadcast_is_disabled(spark, monkeypatch):
    docs = table(
        spark,
        [(n, "one two", "large" if n % 10 else None, "x", None) for n in range(10_000)],
        SCHEMA,
    )
    broadcast_result = (
        add_sampling_columns(docs).select("doc_id", "probability", "sampled").toArrow()
    )
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": "16"}):
        shuffle_result = (
            add_sampling_columns(docs)
            .select(
                *broadcast_result.column_names, F.spark_partition_id().alias("task")
            )
            .toArrow()
        )
    assert_same_rows(shuffle_result.drop_columns("task"), broadcast_result)
    assert np.bincount(shuffle_result["task"]).max() < len(shuffle_result) / 4


def test_recovers_and_balances_synthetic_topics(spark):
    rng = random.Random(0)
    vocabularies = {
        subject: generate_text(seed, 150).split() for seed, subject in enumerate("pqrs")
    }
    subjects = rng.choices("pqrs", [8, 4, 2, 1], k=900)
    words_per_doc = (
        rng.choices(vocabularies[subject], k=20)
        + rng.choices(generate_text(9, 50).split(), k=30)
        for subject in subjects
    )
    rows = [
        (n, " ".join(words), "a", "x", subjects[n])
        for n, words in enumerate(words_per_doc)
    ]
    result_df = add_sampling_columns(
        table(spark, rows, SCHEMA),
        MixtureConfig(topic=0, token_share=0.2, topics=4, topic_examples=400),
    )
    actual = values(result_df.groupBy("topic", "subject").agg(F.sum("probability")))
    assert actual == [
        (str(topic_id), subject, pytest.approx(45))
        for topic_id, subject in enumerate("pqrs")
    ]


def test_raking_matches_dense_iterative_proportional_fitting():
    tokens = np.random.default_rng(0).integers(100, 900, size=(3, 2, 4)).astype(float)
    targets = [
        np.array(shares) * 600 for shares in ([0.5, 0.3, 0.2], [0.4, 0.6], [0.25] * 4)
    ]
    fitted = tokens.copy()
    for axis in [0, 1, 2] * 200:
        other_axes = tuple({0, 1, 2} - {axis})
        fitted *= np.expand_dims(
            targets[axis] / fitted.sum(axis=other_axes), other_axes
        )
    margins = [
        (index.ravel(), target)
        for index, target in zip(np.indices(tokens.shape), targets)
    ]
    assert rake_probabilities(tokens.ravel(), margins) == pytest.approx(
        (fitted / tokens).ravel(), rel=1e-4
    )


def test_overwrites_existing_output_columns(spark):
    docs = table(spark, [(1, "one two", "a", "x", None)], SCHEMA)
    output_columns = ["topic", "n_tokens", "probability", "sampled"]
    result_df = add_sampling_columns(
        docs.withColumns(dict.fromkeys(output_columns, F.lit("clash"))),
        MixtureConfig(token_share=1),
    )
    assert values(result_df, *output_columns) == [("0", 2, 1, True)]


def test_empty_table(spark):
    assert add_sampling_columns(table(spark, [], SCHEMA)).count() == 0


def test_warns_on_conflicting_targets():
    cell_groups = np.array([0, 1])
    with pytest.warns(UserWarning, match="cannot all be met"):
        fitted = rake_probabilities(
            np.array([10.0, 10.0]),
            [(cell_groups, np.array([8.0, 2.0])), (cell_groups, np.array([3.0, 7.0]))],
        )
    assert fitted == pytest.approx([0.3, 0.7])


@pytest.mark.parametrize(
    "wrong", [{"token_share": 0}, {"source": {"a": -1}}, {"lang": -0.5}]
)
def test_rejects_invalid_mixture_config(wrong):
    with pytest.raises(ValueError):
        MixtureConfig(**wrong)


def test_default_mixture_covers_all_documents_and_samples_half_the_tokens(
    spark, sample_dir
):
    result_pdf = source_mixture(spark, sample_dir).toPandas()
    assert (
        len(result_pdf) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
    assert np.average(
        result_pdf["probability"], weights=result_pdf["n_tokens"]
    ) == pytest.approx(0.5, abs=1e-3)
