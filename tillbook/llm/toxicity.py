"""Toxicity classifier trained with positive-unlabelled (PU) learning, which needs no examples labelled as clean.

Moderation labels toxic text but rarely clean text. Unlabelled text is a mixture of both, so the loss on clean
text can be estimated as the loss on unlabelled text minus the toxic contribution. That estimate becomes negative
when the model overfits, and training then applies gradient ascent to it. See Kiryo et al., "Positive-Unlabeled
Learning with Non-Negative Risk Estimator" (2017).

The model is linear in word and word-prefix features, which lets it generalize to unseen inflections.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    PREFIX_MASKS,
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    lookup_sorted,
    count_unique,
    tokenize_words,
)
from tillbook.llm.corpus import (
    bounded_sample,
    compute_document_frequencies,
    apply_text_udf,
    with_struct_fields,
)
from tillbook.llm.learning import minimize_adam

STEM_BYTES = range(3, 9)
FEATURE_BITS = 40
# A feature must be at least this many standard errors more frequent in toxic than in unlabelled texts.
MIN_Z_SCORE = 3.0
# Length normalization: feature values are increasingly downweighted in texts longer than about this many words.
TYPICAL_WORDS = 200
# The L1 penalty is divided by the number of toxic examples, so regularization weakens with more training data.
L1_PENALTY = 0.03
L2_PENALTY = 1e-5
# An unknown class prior is estimated by cross-validation from an initial guess, assuming toxic texts are a minority.
PRIOR_FOLDS = 3
INITIAL_PRIOR = 0.1
MAX_PRIOR_ESTIMATE = 0.4


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected features, their weights, and the bias (log-odds when no feature is present)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    max_examples: int = 20_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Fit a model on the ``text`` column of confirmed ``toxic`` rows and ``unlabelled`` rows.

    ``prior`` is the fraction of unlabelled texts that are toxic; if omitted, it is estimated from the same rows.
    Training uses at most ``max_examples`` distinct texts from each input, each represented by at most ``max_features``
    values. Duplicate texts count once. If either input has no examples, or the prior is 0 or 1, the model scores every
    text with the prior, or 0 if none was given.
    """
    if prior is not None and not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    combined = toxic.selectExpr("text", "true AS confirmed").union(
        unlabelled.selectExpr("text", "false")
    )
    sample = bounded_sample(combined, max_examples, per="confirmed")
    label_counts = dict(sample.groupBy("confirmed").count().collect())
    if len(label_counts) < 2 or prior in (0, 1):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), _log_odds(prior or 0))

    features = _select_features(
        sample,
        label_counts[True],
        label_counts[False],
        prior or INITIAL_PRIOR,
        max_features,
    )
    vector_col = apply_text_udf(
        "text",
        partial(_vectorize_as_lists, features),
        "array<struct<column: int, value: float>>",
    )
    fold_col = F.pmod(F.hash("text"), F.lit(PRIOR_FOLDS)).alias("fold")
    examples = sample.select(
        "confirmed", fold_col, vector_col.alias("vector")
    ).toArrow()
    vectors = examples["vector"].combine_chunks()
    rows = offsets_to_segment_ids(
        lengths_to_offsets(vectors.value_lengths().to_numpy())
    )
    columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
    is_positive = examples["confirmed"].to_numpy()
    folds = examples["fold"].to_numpy()

    def compute_logits(parameters: np.ndarray) -> np.ndarray:
        return (
            np.bincount(rows, values * parameters[columns], len(is_positive))
            + parameters[-1]
        )

    def fit(train_mask: np.ndarray, prior: float) -> np.ndarray:
        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            weights = parameters[:-1]
            logit_grads = np.zeros(len(is_positive))
            logit_grads[train_mask] = risk_gradient(
                compute_logits(parameters)[train_mask], is_positive[train_mask], prior
            )
            penalty_grad = (
                L1_PENALTY / label_counts[True] * np.sign(weights)
                + L2_PENALTY * weights
            )
            return np.append(
                np.bincount(columns, values * logit_grads[rows], len(weights))
                + penalty_grad,
                logit_grads.sum(),
            )

        return minimize_adam(
            compute_gradient,
            np.append(np.zeros(len(features)), _log_odds(prior)),
            steps=250,
            rate=0.2,
        )

    if prior is None:
        # Rank texts by out-of-fold predictions. The ranking is largely insensitive to a wrong initial prior.
        oof_logits = np.zeros(len(is_positive))
        for holdout_mask in (folds == fold for fold in range(PRIOR_FOLDS)):
            if len(np.unique(is_positive[~holdout_mask])) == 2:
                oof_logits[holdout_mask] = compute_logits(
                    fit(~holdout_mask, INITIAL_PRIOR)
                )[holdout_mask]
        prior = estimate_prior(oof_logits[is_positive], oof_logits[~is_positive])
    fitted_parameters = fit(np.ones(len(is_positive), bool), prior)
    return ToxicityModel(features, fitted_parameters[:-1], float(fitted_parameters[-1]))


def estimate_prior(toxic_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Estimate the fraction of unlabelled texts that are toxic from the two score distributions.

    Above a threshold that only toxic texts reach, the ratio of the unlabelled to the toxic tail probability equals the
    prior. The threshold is chosen to minimize an upper confidence bound on that ratio; see Garg et al., "Mixture
    Proportion Estimation and PU Learning" (2021). Uninformative scores would give 1, so the estimate is capped at
    ``MAX_PRIOR_ESTIMATE``.
    """
    thresholds = np.unique(toxic_scores)
    toxic_tail, unlabelled_tail = (
        1 - np.searchsorted(np.sort(scores), thresholds) / len(scores)
        for scores in (toxic_scores, unlabelled_scores)
    )
    error_margin = 0.5 / math.sqrt(len(toxic_scores)) + 0.5 / math.sqrt(
        len(unlabelled_scores)
    )
    best_index = ((unlabelled_tail + error_margin) / toxic_tail).argmin()
    return float(
        np.clip(
            unlabelled_tail[best_index] / toxic_tail[best_index],
            0.5 / (len(unlabelled_scores) + 1),
            MAX_PRIOR_ESTIMATE,
        )
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted`` (1 if score >= 0.5, else 0).

    Rows are scored independently, without a shuffle, so duplicate rows are preserved and nulls in other columns have
    no effect. Null and empty texts are scored from the bias alone. Existing columns with these names are overwritten,
    and empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        rows, columns, values = _vectorize(model.features, texts)
        scores = _sigmoid(
            np.bincount(rows, values * model.weights[columns], len(texts)) + model.bias
        )
        return pa.StructArray.from_arrays(
            [scores, (scores >= 0.5).astype(np.int32)], ["score", "predicted"]
        )

    return with_struct_fields(
        docs,
        apply_text_udf("text", score_batch, "struct<score: double, predicted: int>"),
    )


def risk_gradient(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk, under logistic loss, with respect to each example's logit."""
    positive_weights = is_positive * (prior / is_positive.sum())
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    scores = _sigmoid(logits)
    if (negative_weights * np.logaddexp(0, logits)).sum() < 0:
        return -negative_weights * scores
    return positive_weights * (scores - 1) + negative_weights * scores


def _select_features(
    sample: DataFrame, n_toxic: int, n_unlabelled: int, prior: float, limit: int
) -> np.ndarray:
    """Select the features most overrepresented in toxic texts, using the arcsine test of two proportions."""

    def compute_feature_rates(
        df: DataFrame, n_docs: int, column_name: str
    ) -> DataFrame:
        return compute_document_frequencies(df, _distinct_features).select(
            "feature", (F.col("documents") / n_docs).alias(column_name)
        )

    toxic_rates = compute_feature_rates(sample.where("confirmed"), n_toxic, "toxic")
    unlabelled_rates = compute_feature_rates(
        sample.where("NOT confirmed"), n_unlabelled, "unlabelled"
    )
    # Unlabelled data includes toxic texts, so a feature's rate there is at least prior times its toxic rate.
    floored_rate = F.greatest("unlabelled", F.col("toxic") * prior)
    z_score = (
        2
        * (F.asin(F.sqrt("toxic")) - F.asin(F.sqrt(floored_rate)))
        / math.sqrt(1 / n_toxic + 1 / n_unlabelled)
    )
    scored_features = toxic_rates.join(unlabelled_rates, "feature", "left").select(
        "feature", z_score.alias("evidence")
    )
    top_features = (
        scored_features.where(F.col("evidence") >= MIN_Z_SCORE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(limit)
    )
    return np.array(sorted(row.feature for row in top_features.collect()), np.uint64)


def _extract_feature_hashes(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and word prefix, and the word count of each text."""
    words = tokenize_words(texts)
    word_rows = offsets_to_segment_ids(words.offsets)
    rows, hashes = [word_rows], [words.hashes]
    for prefix_len in STEM_BYTES:
        long_enough = np.flatnonzero(words.lengths >= prefix_len)
        rows.append(word_rows[long_enough])
        hashes.append(
            splitmix64(~(words.heads[long_enough] & PREFIX_MASKS[prefix_len]))
        )
    return (
        np.concatenate(rows),
        np.concatenate(hashes) >> (64 - FEATURE_BITS),
        np.diff(words.offsets),
    )


def _distinct_features(texts: pa.Array) -> np.ndarray:
    rows, hashes, _ = _extract_feature_hashes(texts)
    return count_unique(rows << FEATURE_BITS | hashes.view(np.int64))[0] & (
        (1 << FEATURE_BITS) - 1
    )


def _vectorize(
    features: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' sparse feature matrix in COO format: rows, columns and values."""
    rows, hashes, n_words = _extract_feature_hashes(texts)
    matched, columns = lookup_sorted(features, hashes)
    packed_keys, counts = count_unique(rows[matched] << 32 | columns)
    rows = packed_keys >> 32
    return (
        rows,
        packed_keys & 0xFFFFFFFF,
        np.log1p(counts) / np.sqrt(1 + n_words[rows] / TYPICAL_WORDS),
    )


def _vectorize_as_lists(features: np.ndarray, texts: pa.Array) -> pa.Array:
    rows, columns, values = _vectorize(features, texts)
    entries = pa.StructArray.from_arrays(
        [columns.astype(np.int32), values.astype(np.float32)], ["column", "value"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32), entries
    )


def _log_odds(probability: float) -> float:
    return math.log(max(probability, 1e-9) / max(1 - probability, 1e-9))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
