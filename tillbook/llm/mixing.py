"""Sample a training mixture that meets target token shares by source, language and topic simultaneously.

Spark counts the tokens in each cell, a combination of source, language and topic. Iterative proportional
fitting (Deming and Stephan, 1940) then rescales the cells by source, by language and by topic in turn until
all three marginal totals meet their targets. A cell's final scale factor is the sampling probability of its
documents. Documents are shuffled only if the cell table is too large to broadcast, in which case a salted join
spreads each large cell across many tasks.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import tokenize_words
from tillbook.llm.corpus import (
    fits_broadcast,
    apply_text_udf,
    deterministic_uniform,
    flatten_packed_rows,
)
from tillbook.llm.topics import TopicModel, train_topic_model
from tillbook.operators.skew import salted_join_by_count
from tillbook.storage import checkpoint

MARGINS = ("source", "lang", "topic")
# Fitting holds one value per cell in driver memory. Above this limit, sources must be grouped more coarsely.
MAX_CELLS = 2_000_000

Target = float | Mapping[str | None, float]


@dataclass(frozen=True)
class MixtureConfig:
    """Target token shares and the overall fraction of tokens to sample.

    A target is either a mapping from value to weight, where unlisted values get zero weight, or an exponent applied
    to the current shares: 1 preserves them and 0 makes them uniform. The topic exponent applies within each language,
    because a topic may occur in only one language and must not override that language's target. If ``topic_column``
    is not set, each text is assigned to the nearest of ``topics`` clusters fitted on at most ``topic_examples`` texts.
    """

    source: Target = 0.5
    lang: Target = 0.7
    topic: Target = 0.7
    token_share: float = 0.5
    topic_column: str | None = None
    seed: int = 0
    topics: int = 8
    topic_examples: int = 2_000

    def __post_init__(self):
        if not 0 < self.token_share <= 1:
            raise ValueError("token_share must be above 0 and at most 1")
        for margin in MARGINS:
            target = getattr(self, margin)
            if (
                min(target.values(), default=0) < 0
                if isinstance(target, Mapping)
                else target < 0
            ):
                raise ValueError(f"the target for {margin} must not be negative")


def add_sampling_columns(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add ``topic``, ``n_tokens`` (word count), ``probability`` and ``sampled`` columns.

    Sampling is without replacement: a value with too few tokens for its target is included in full, and the shortfall
    is redistributed to the other values. Null sources, languages and topics are treated as ordinary values. Null and
    empty texts have no tokens and are never sampled. Sampling is deterministic in seed, id and text, so duplicate rows
    get the same outcome and reruns select the same rows. Texts are not truncated, existing columns with these four
    names are overwritten, and empty input gives empty output.
    """
    return flatten_packed_rows(_draw_samples(docs, config))


def sample_mixture(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the rows that ``add_sampling_columns`` marks as sampled, with their original columns unchanged."""
    return _draw_samples(docs, config).where("added.sampled").select("row.*")


def rake_probabilities(
    tokens: np.ndarray,
    margins: list[tuple[np.ndarray, np.ndarray]],
    tolerance: float = 1e-7,
    max_iterations: int = 2_000,
) -> np.ndarray:
    """Fit each cell's sampling probability. Each margin is a pair of (value index per cell, target tokens per value).

    If the targets conflict, warn and return the result of the last iteration, which favours the last margin.
    """
    scale = np.ones(len(tokens))

    def expected_tokens(codes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return np.bincount(codes, tokens * np.minimum(scale, 1), len(targets))

    for _ in range(max_iterations):
        for codes, targets in margins:
            factors = targets / np.maximum(expected_tokens(codes, targets), 1e-100)
            scale = np.minimum(scale * factors[codes], 1e100)
        error = max(
            np.abs(expected_tokens(codes, targets) - targets).sum()
            for codes, targets in margins
        ) / max(tokens.sum(), 1)
        if error <= tolerance:
            break
    else:
        warnings.warn(
            f"the targets cannot all be met; they are missed by {error:.2%} of the tokens",
            stacklevel=2,
        )
    return np.minimum(scale, 1)


def _draw_samples(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    model = (
        None
        if config.topic_column
        else train_topic_model(docs, config.topics, config.topic_examples)
    )
    text_stats = apply_text_udf(
        "text",
        partial(_count_tokens_and_assign_topics, model),
        "struct<n_tokens: long, topic: string>",
    )
    rows = docs.select(F.struct("*").alias("row"), text_stats.alias("measured"))
    topic = (
        F.col("row")[config.topic_column]
        if config.topic_column
        else F.col("measured.topic")
    )
    margin_cols = (F.col("row.source"), F.col("row.lang"), topic)
    cell = F.struct(
        *(col.cast("string").alias(name) for name, col in zip(MARGINS, margin_cols))
    )
    random_value = deterministic_uniform(F.lit(config.seed), "row.doc_id", "row.text")
    rows = rows.select(
        "row", "measured.n_tokens", cell.alias("cell"), random_value.alias("draw")
    )

    cell_counts = rows.groupBy("cell").agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents")
    )
    cell_probs = checkpoint(
        _compute_cell_probabilities(cell_counts.where("tokens > 0"), config)
    )
    if fits_broadcast(
        cell_probs,
        F.expr("96 + octet_length(concat_ws('', cell.source, cell.lang, cell.topic))"),
    ):
        joined = rows.join(F.broadcast(cell_probs), "cell", "left")
    else:
        joined = salted_join_by_count(
            rows, cell_probs, "cell", "documents", spread_by="draw", how="left"
        )

    probability = F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(0.0)
    is_sampled = F.col("draw") < probability
    added_cols = F.struct(
        "cell.topic",
        "n_tokens",
        probability.alias("probability"),
        is_sampled.alias("sampled"),
    )
    return joined.select("row", added_cols.alias("added"))


def _compute_cell_probabilities(
    cell_counts: DataFrame, config: MixtureConfig
) -> DataFrame:
    table = (
        cell_counts.select("cell.*", "tokens", "documents")
        .orderBy(*MARGINS)
        .limit(MAX_CELLS + 1)
        .toArrow()
    )
    if len(table) > MAX_CELLS:
        raise ValueError(
            f"more than {MAX_CELLS} combinations of source, language and topic; group the sources"
        )
    tokens = table["tokens"].to_numpy().astype(float)
    encoded = {
        name: table[name].combine_chunks().dictionary_encode(null_encoding="encode")
        for name in MARGINS
    }
    indices = {name: column.indices.to_numpy() for name, column in encoded.items()}
    weights = {
        name: _target_weights(
            getattr(config, name),
            column.dictionary.to_pylist(),
            np.bincount(indices[name], tokens),
        )
        for name, column in encoded.items()
    }
    eligible_tokens = tokens * np.all(
        [weights[name][indices[name]] > 0 for name in MARGINS], axis=0
    )
    budget = config.token_share * tokens.sum()
    targets = {
        name: _allocate_budget(
            budget, weights[name], np.bincount(indices[name], eligible_tokens)
        )
        for name in MARGINS
    }
    if not isinstance(config.topic, Mapping):
        targets["topic"] = np.zeros(len(weights["topic"]))
        for lang_index, lang_budget in enumerate(targets["lang"]):
            available = np.bincount(
                indices["topic"], eligible_tokens * (indices["lang"] == lang_index)
            )
            targets["topic"] += _allocate_budget(
                lang_budget, (available > 0) * available**config.topic, available
            )
    margins = [(indices[name], targets[name]) for name in reversed(MARGINS)]
    cell_probs = cell_counts.sparkSession.createDataFrame(
        table.append_column("probability", [rake_probabilities(tokens, margins)])
    )
    return cell_probs.select(
        F.struct(*MARGINS).alias("cell"), "documents", "probability"
    )


def _target_weights(target: Target, values: list, tokens: np.ndarray) -> np.ndarray:
    if isinstance(target, Mapping):
        return np.array([target.get(value, 0) for value in values], float)
    return tokens**target


def _allocate_budget(
    budget: float, weights: np.ndarray, available: np.ndarray
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, capping each value at its ``available`` tokens."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        active_weights = weights * ~is_capped
        allocations = (
            (budget - available[is_capped].sum())
            * active_weights
            / (active_weights.sum() or 1)
        )
        if not (exceeds_cap := allocations > available).any():
            return np.where(is_capped, available, allocations)
        is_capped |= exceeds_cap


def _count_tokens_and_assign_topics(
    model: TopicModel | None, texts: pa.Array
) -> pa.Array:
    words = tokenize_words(texts)
    topics = model.topics_of(words) if model else pa.nulls(len(texts), pa.string())
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), topics], ["n_tokens", "topic"]
    )
