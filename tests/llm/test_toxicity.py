import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, table
from tests.support import assert_same_rows, values
from tillbook.llm.corpus import assign_fold, read_table
from tillbook.llm.jobs import toxicity_scores
from tillbook.llm.toxicity import (
    ToxicityModel,
    estimate_prior,
    risk_gradient,
    score_toxicity,
    train_toxicity_model,
)


def generate_toxic_text(seed: int, n_words: int = 40) -> str:
    """Generate text containing a synthetic insult whose suffix varies with the seed."""
    return f"{generate_text(seed, n_words)} grobnak{seed} {generate_text(-seed, 3)} grobnak{seed % 7}"


def test_trains_without_negative_labels_and_scores_edge_case_rows(spark):
    toxic_df = table(
        spark, [(n, generate_toxic_text(n)) for n in range(60)] + [(None, None)]
    )
    unlabelled_df = table(
        spark,
        [
            (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 45))
            for n in range(100, 500)
        ],
    )
    model = train_toxicity_model(toxic_df, unlabelled_df, prior=0.2, max_examples=300)
    text_with_toxic_suffix = generate_text(1, 20_000) + " grobnak" * 2_000
    rows = [
        (1, generate_toxic_text(999)),
        (2, generate_text(998, 45)),
        (2, generate_text(998, 45)),
        (3, None),
        (None, ""),
        (4, text_with_toxic_suffix),
    ]
    scored_df = score_toxicity(table(spark, rows), model)
    assert values(scored_df, "doc_id", "predicted") == [
        (1, 1),
        (2, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (None, 0),
    ]
    assert all(
        0 <= score <= 1 and extra == "extra"
        for score, extra in values(scored_df, "score", "`a.b`")
    )
    assert score_toxicity(table(spark, []), model).count() == 0


def test_score_defaults_to_prior_without_toxic_examples(spark):
    docs = table(spark, [(1, "some text")])
    model = train_toxicity_model(table(spark, []), docs, prior=0.1)
    assert score_toxicity(docs, model).first().score == pytest.approx(0.1)


def test_uses_gradient_ascent_when_risk_estimate_is_negative():
    is_positive = np.array([True, False])
    assert risk_gradient(np.zeros(2), is_positive, 0.2) == pytest.approx([-0.2, 0.5])
    overfitted_gradient = risk_gradient(
        np.array([math.log(99), -math.log(99)]), is_positive, 0.2
    )
    assert overfitted_gradient == pytest.approx([0.2 * 0.99, -0.01])


def test_risk_gradient_matches_finite_differences():
    log_odds = np.random.default_rng(0).normal(size=12)
    is_positive = np.arange(12) < 4

    def compute_risk(scores: np.ndarray) -> float:
        positive_loss = np.log1p(np.exp(-scores))
        negative_loss = np.log1p(np.exp(scores))
        negative_class_risk = (
            negative_loss[~is_positive].mean() - 0.3 * negative_loss[is_positive].mean()
        )
        return 0.3 * positive_loss[is_positive].mean() + max(negative_class_risk, 0)

    numerical_gradient = [
        (compute_risk(log_odds + step) - compute_risk(log_odds - step)) / 2e-6
        for step in 1e-6 * np.eye(12)
    ]
    assert risk_gradient(log_odds, is_positive, 0.3) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_score_at_threshold_is_classified_as_toxic(spark):
    neutral_model = ToxicityModel(np.empty(0, np.uint64), np.empty(0), bias=0.0)
    assert values(
        score_toxicity(table(spark, [(1, "text")]), neutral_model), "score", "predicted"
    ) == [(0.5, 1)]


@pytest.mark.parametrize("prior", [0.02, 0.25])
def test_estimates_class_prior_from_scores(prior):
    rng = np.random.default_rng(1)
    unlabelled_scores = rng.normal(size=20_000) + 6 * (rng.random(20_000) < prior)
    assert estimate_prior(
        rng.normal(size=2_000) + 6, unlabelled_scores
    ) == pytest.approx(prior, rel=0.15)


@pytest.mark.parametrize(
    "known", ["true", "toxic = 1"], ids=["all labels", "only toxic labels"]
)
def test_held_out_recall_and_false_positive_rate(spark, large_dir, tmp_path, known):
    labels_df = read_table(spark, large_dir, "labels")
    labels_df.where(known).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    scored_df = (
        toxicity_scores(spark, str(tmp_path))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        scored_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_label = F.when(assign_fold("doc_id", 5) == 0, 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    prediction_dfs = [
        toxicity_scores(spark, data_dir).select("doc_id", "predicted")
        for data_dir in (sample_dir, str(tmp_path))
    ]
    assert_same_rows(*prediction_dfs)
