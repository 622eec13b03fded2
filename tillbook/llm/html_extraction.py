"""Extract the main text of web pages with a linear-chain conditional random field (CRF) over leaf blocks.

State scores come from each block's text and its ancestors' tags and names; transition scores favour adjacent blocks
with the same label. Viterbi decoding finds the best label sequence for the whole page, so a one-word paragraph inside
an article is kept while a long comment is dropped. See Lafferty et al., "Conditional Random Fields" (2001).
"""

from collections import Counter
from dataclasses import dataclass
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from tillbook.llm.corpus import (
    bounded_sample,
    apply_text_udf,
    deterministic_uniform,
    with_struct_fields,
)
from tillbook.llm.html_blocks import parse_leaf_blocks, blocks_to_lines
from tillbook.llm.html_features import extract_block_features
from tillbook.llm.learning import minimize_adam, forward_backward, viterbi
from tillbook.llm.page_layouts import generate_synthetic_pages
from tillbook.storage import checkpoint

# Minimum number of training pages a feature must appear in. Rarer features overfit to individual pages.
MIN_PAGES = 3
L2_PENALTY = 1.0


@dataclass(frozen=True)
class ExtractionModel:
    """CRF feature weights (positive favours main text) and transition scores between other (0) and main (1) text."""

    weights: dict[str, float]
    transitions: np.ndarray


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return ``html`` and a weak ``main_text`` label for pages whose markup identifies the main content.

    Pages with an ambiguous boilerplate name, such as "related-work", are skipped.
    """

    def extract_marked_text(html: str) -> str:
        blocks = parse_leaf_blocks(html)
        if any(
            container.naming == "part"
            for block in blocks
            for container in block.element.boxes
        ):
            return ""
        return "\n".join(
            blocks_to_lines(block for block in blocks if block.element.zone == "main")
        )

    main_text = apply_text_udf(
        "html",
        lambda htmls: pa.array(
            map(extract_marked_text, htmls.to_pylist()), pa.string()
        ),
        "string",
    )
    return pages.select("html", main_text.alias("main_text")).where("main_text <> ''")


def train_without_labels(pages: DataFrame, max_pages: int = 1_500) -> ExtractionModel:
    """Train the CRF on up to ``max_pages`` pages: at most a quarter weakly labelled from markup, the rest synthetic.

    Synthetic pages cover misleading and missing names, so training works even if no input page has useful markup.
    The sampling fraction grows until enough labelled pages are found or the whole input has been scanned.
    """
    target_count = max_pages // 4
    fraction = 2 * max(target_count, 1) / max(pages.count(), 1)
    while True:
        weakly_labelled = bounded_sample(
            checkpoint(
                label_by_markup(pages.where(deterministic_uniform("html") < fraction))
            ),
            target_count,
        )
        if fraction >= 1 or weakly_labelled.count() == target_count:
            break
        fraction *= 8
    labelled_pages = weakly_labelled.union(
        generate_synthetic_pages(pages.sparkSession, max_pages - target_count)
    )
    return train_extraction_model(checkpoint(labelled_pages), max_pages)


def train_extraction_model(
    labelled_pages: DataFrame, max_pages: int = 1_500
) -> ExtractionModel:
    """Train the CRF on at most ``max_pages`` distinct rows of ``html`` and ``main_text`` (one block per line).

    Pages of any length are used, but rows with a null in either column are dropped. Raises ``ValueError`` if no
    labelled page has any text, because an untrained model would extract nothing from every page. Use
    ``train_without_labels`` when no labels are available.
    """

    @F.arrow_udf("array<struct<features: array<string>, main: boolean>>")
    def featurize(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
        sequences = [
            _label_blocks(*page)
            for page in zip(htmls.to_pylist(), main_texts.to_pylist())
        ]
        return pa.array(
            sequences,
            pa.list_(
                pa.struct({"features": pa.list_(pa.string()), "main": pa.bool_()})
            ),
        )

    sample = bounded_sample(
        labelled_pages.select("html", "main_text").dropna(), max_pages
    )
    pages = sample.select(
        F.xxhash64("*").alias("order"), featurize("html", "main_text").alias("blocks")
    ).toArrow()
    if not (
        sequences := [
            page for page in pages.sort_by("order")["blocks"].to_pylist() if page
        ]
    ):
        raise ValueError("there is no labelled page with any text")
    return _fit_crf(sequences)


def extract_main_text(pages: DataFrame, model: ExtractionModel) -> DataFrame:
    """Add ``text`` (the main blocks of the full ``html``, one per line) and ``n_blocks`` (the page's block count).

    Null, empty and textless pages produce empty text; malformed or truncated HTML is parsed best-effort. Rows are
    decoded independently without a shuffle, so duplicates are preserved and nulls in other columns have no effect.
    Ties are resolved as non-main text. Existing ``text`` and ``n_blocks`` columns are overwritten, and empty input
    produces an empty result.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        parsed_pages = [parse_leaf_blocks(html) for html in htmls.to_pylist()]
        get_weight = model.weights.get
        logits = [
            sum([get_weight(name, 0.0) for name in names])
            for page in parsed_pages
            for names in extract_block_features(page)
        ]
        offsets = lengths_to_offsets([len(page) for page in parsed_pages])
        is_main = iter(
            viterbi(
                _state_scores(np.array(logits)), model.transitions, offsets
            ).tolist()
        )
        texts = [
            "\n".join(blocks_to_lines([block for block in page if next(is_main)]))
            for page in parsed_pages
        ]
        return pa.StructArray.from_arrays(
            [texts, np.diff(offsets)], ["text", "n_blocks"]
        )

    return with_struct_fields(
        pages,
        apply_text_udf("html", extract_batch, "struct<text: string, n_blocks: long>"),
    )


def _label_blocks(html: str, main_text: str) -> list[dict]:
    blocks = parse_leaf_blocks(html)
    main_lines = {" ".join(line.split()) for line in main_text.split("\n")}
    labels = []
    for _, line_blocks in groupby(blocks, lambda block: block.line):
        line_blocks = list(line_blocks)
        min_depth = min(len(block.element.boxes) for block in line_blocks)
        is_outermost = [len(block.element.boxes) == min_depth for block in line_blocks]
        if blocks_to_lines(line_blocks)[0] in main_lines:
            labels += [True] * len(line_blocks)
        else:
            labels += (
                is_outermost
                if blocks_to_lines(compress(line_blocks, is_outermost))[0] in main_lines
                else [False] * len(line_blocks)
            )
    return [
        {"features": sorted(names), "main": is_main}
        for names, is_main in zip(extract_block_features(blocks), labels)
    ]


def _fit_crf(pages: list[list[dict]]) -> ExtractionModel:
    """Minimise the L2-regularised negative log-likelihood. Its gradient is expected minus observed feature counts."""
    page_counts = Counter(
        name
        for page in pages
        for name in {name for block in page for name in block["features"]}
    )
    feature_index = {
        name: index
        for index, name in enumerate(
            sorted(name for name in page_counts if page_counts[name] >= MIN_PAGES)
        )
    }
    blocks = [block for page in pages for block in page]
    active_features = [
        [feature_index[name] for name in block["features"] if name in feature_index]
        for block in blocks
    ]
    rows = offsets_to_segment_ids(
        lengths_to_offsets([len(columns) for columns in active_features])
    )
    columns = np.array(
        [column for columns in active_features for column in columns], np.intp
    )
    labels = np.array([block["main"] for block in blocks], np.intp)
    offsets = lengths_to_offsets([len(page) for page in pages])
    successor_indices = np.setdiff1d(np.arange(len(blocks)), offsets)
    observed_transitions = np.bincount(
        2 * labels[successor_indices - 1] + labels[successor_indices], minlength=4
    )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        logits = np.bincount(rows, parameters[4:][columns], len(blocks))
        marginals, expected_transitions = forward_backward(
            _state_scores(logits), parameters[:4].reshape(2, 2), offsets
        )
        weight_gradient = np.bincount(
            columns, (marginals[:, 1] - labels)[rows], len(feature_index)
        )
        return (
            np.concatenate(
                [expected_transitions.ravel() - observed_transitions, weight_gradient]
            )
            + L2_PENALTY * parameters
        )

    fitted_params = minimize_adam(
        compute_gradient, np.zeros(4 + len(feature_index)), steps=120, rate=0.3
    )
    return ExtractionModel(
        dict(zip(feature_index, fitted_params[4:].tolist())),
        fitted_params[:4].reshape(2, 2),
    )


def _state_scores(logits: np.ndarray) -> np.ndarray:
    return np.column_stack([np.zeros(len(logits)), logits])
