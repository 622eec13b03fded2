"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is represented as a unit TF-IDF vector of letter trigrams. Each language's examples are clustered so that
different scripts, registers or dialects get separate centroids, and a text is assigned the language of the centroid
with the highest cosine similarity. Short texts score low against every centroid, so the rejection threshold is
relative to the median similarity of that language's training examples of the same length.
"""

import warnings
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import iter_text_chunks, count_unique
from tillbook.llm.corpus import bounded_sample, apply_text_udf, with_struct_fields
from tillbook.llm.vectors import (
    FEATURE_BITS,
    NUM_FEATURES,
    SparseCounts,
    SparseVectors,
    spherical_kmeans,
    normalize_columns,
    compute_idf,
    concat_non_empty,
    row_sums,
    build_tfidf_vectors,
)

UNDETERMINED = "und"
CLUSTERING_STEPS = 6
# Smaller clusters consist of outliers. Giving them a centroid would prevent similar texts from being rejected.
MIN_CLUSTER_SHARE = 0.05
# Low enough to accept a text that mixes two languages.
MIN_RELATIVE_SIMILARITY = 0.4
# Scripts from this code point up have thousands of characters. Their trigrams are too sparse, so unigrams are used.
FIRST_IDEOGRAPH = 0x3400
PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, rejected: boolean, n_letters: long>"
)

_PROFILE_SCHEMA = "lang string, centroid array<float>, log_lengths array<double>, usual_cosines array<double>"


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    ``centroids`` has one row per hashed n-gram and one column per centroid, and ``languages`` labels the columns.
    ``usual`` holds a calibration curve per centroid: log2 letter counts and the language's median cosine at each.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    usual: tuple[tuple[list[float], list[float]], ...]


def train_language_model(
    labelled_docs: DataFrame, centroids: int = 3, max_examples: int = 1_000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null ``lang`` or no letters.

    Document frequencies are computed over all labelled rows. Each language is clustered in its own task into up to
    ``centroids`` clusters, using at most ``max_examples`` distinct texts regardless of how often each is duplicated.
    """
    labelled_docs = labelled_docs.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    idf = 1 + compute_idf(labelled_docs, _count_ngrams)
    sample = bounded_sample(labelled_docs, max_examples, per="lang")
    profiles = sample.groupBy("lang").applyInArrow(
        lambda examples: _build_language_profile(examples, idf, centroids),
        _PROFILE_SCHEMA,
    )
    profiles = profiles.toArrow().sort_by("lang")
    centroid_matrix = (
        profiles["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    calibration_curves = zip(
        profiles["log_lengths"].to_pylist(), profiles["usual_cosines"].to_pylist()
    )
    return LanguageModel(
        idf,
        np.ascontiguousarray(centroid_matrix.T),
        tuple(profiles["lang"].to_pylist()),
        tuple(calibration_curves),
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_closeness: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Classify the full ``text`` and add ``lang_pred``, ``score`` (cosine similarity), ``rejected`` and ``n_letters``.

    A text is rejected if its score is at most ``min_closeness`` times the expected score for its nearest language and
    length; ``lang_pred`` is still set to that language. Ties are broken by language name. Null texts and texts without
    letters are labelled ``und``, scored 0 and rejected, as is every text if the model has no languages. Rows are
    classified independently without a shuffle, so duplicates are preserved and empty input yields empty output.
    Existing columns with these four names are overwritten.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            "text", partial(_classify, model, min_closeness), PREDICTION_SCHEMA
        ),
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_closeness: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Drop rejected rows and fill null ``lang`` values with the prediction, leaving all other values unchanged.

    A model with no languages has no basis for rejection, so in that case warn and drop only texts without letters.
    """
    predictions = identify_language(
        docs.select(F.struct("*").alias("row"), "text"), model, min_closeness
    )
    if not model.languages:
        warnings.warn(
            "no language was learned, so every text with a letter stays", stacklevel=2
        )
        return predictions.where("n_letters > 0").select("row.*")
    row_with_lang = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return (
        predictions.where("NOT rejected")
        .select(row_with_lang.alias("row"))
        .select("row.*")
    )


def _classify(model: LanguageModel, min_closeness: float, texts: pa.Array) -> pa.Array:
    vectors, n_letters = _vectorize(texts, model.idf)
    # Column 0 is a sentinel for an undetermined language. It is the maximum only if the model has no centroids.
    cosines = np.column_stack(
        [np.full(len(texts), -1.0), vectors.dot(model.centroids).round(6)]
    )
    nearest_centroid = np.where(n_letters > 0, cosines.argmax(axis=1), 0)
    scores = cosines.max(axis=1).clip(0, 1)
    expected_scores = np.zeros(len(texts))
    for centroid_index, (log_lengths, medians) in enumerate(model.usual, 1):
        rows = np.flatnonzero(nearest_centroid == centroid_index)
        log_length = np.log2(n_letters[rows])
        # Below the shortest training length, assume the expected cosine scales with the square root of the length.
        expected_scores[rows] = np.interp(log_length, log_lengths, medians) * 2 ** (
            np.minimum(log_length - log_lengths[0], 0) / 2
        )
    fields = {
        "lang_pred": pa.array([UNDETERMINED, *model.languages]).take(nearest_centroid),
        "score": scores,
        "rejected": scores <= min_closeness * expected_scores,
        "n_letters": n_letters,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _count_ngrams(texts: pa.Array) -> SparseCounts:
    """Count one hashed n-gram per letter: a centred trigram padded at word boundaries, or a unigram for ideographs."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *strings, " "]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    unique_code_points = np.flatnonzero(np.bincount(code_points)).tolist()
    lowercase_lookup = np.zeros(unique_code_points[-1] + 1, np.uint32)
    lowercase_lookup[unique_code_points] = [
        ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        for code_point in unique_code_points
    ]
    letters = lowercase_lookup[code_points]

    hashes = (letters[:-2] * np.uint32(0x01000193) + letters[1:-1]) * np.uint32(
        0x01000193
    ) + letters[2:]
    if unique_code_points[-1] >= FIRST_IDEOGRAPH:
        hashes = np.where(letters[1:-1] >= FIRST_IDEOGRAPH, letters[1:-1], hashes)
    hashes = (hashes ^ (hashes >> 15)) * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS)
    key_dtype = np.uint32 if len(texts) <= 1 << (32 - FEATURE_BITS) else np.uint64
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=key_dtype) << FEATURE_BITS,
        [len(text) + 1 for text in strings],
    )
    keys, counts = count_unique((row_prefixes | hashes)[letters[1:-1] != 0])
    return (
        (keys >> FEATURE_BITS).astype(np.intp),
        (keys & (NUM_FEATURES - 1)).astype(np.intp),
        counts,
    )


def _vectorize(texts: pa.Array, idf: np.ndarray) -> tuple[SparseVectors, np.ndarray]:
    """Return each text's TF-IDF vector and letter count."""
    counts = _count_ngrams(texts)
    vectors = build_tfidf_vectors(counts, len(texts), idf)
    return vectors, row_sums(counts[2], vectors.offsets)


def _build_language_profile(
    examples: pa.Table, idf: np.ndarray, n_clusters: int
) -> pa.Table:
    """Cluster one language's examples and return a row per centroid.

    Clusters are initialised by ranking the texts by cosine similarity to the longest one.
    """
    vector_chunks, n_letters = zip(
        *(_vectorize(chunk, idf) for chunk in iter_text_chunks(examples["text"].sort()))
    )
    vectors = concat_non_empty(vector_chunks)
    n_letters = np.concatenate(n_letters)
    n_letters, centroids, log_lengths, medians = n_letters[n_letters > 0], [], [], []
    if len(n_letters):
        longest_text_vector = vectors.sums(
            [np.arange(len(n_letters)) == n_letters.argmax()]
        )
        ranks = vectors.dot(longest_text_vector)[:, 0].argsort(kind="stable").argsort()
        cluster_masks = spherical_kmeans(
            vectors,
            ranks * n_clusters // len(ranks),
            CLUSTERING_STEPS,
            MIN_CLUSTER_SHARE,
        )
        cluster_sums = vectors.sums(cluster_masks)
        is_member = np.column_stack(cluster_masks)
        # Leave each example out of its own centroid, or its similarity would be inflated relative to unseen texts.
        dot_products = vectors.dot(cluster_sums)
        squared_norms = (cluster_sums**2).sum(axis=0) - is_member * (
            2 * dot_products - 1
        )
        cosines = (
            ((dot_products - is_member) / np.sqrt(np.maximum(squared_norms, 1)))
            .max(axis=1)
            .clip(0, 1)
        )
        length_bins = np.log2(n_letters).round()
        centroids, log_lengths = list(normalize_columns(cluster_sums).T), np.unique(
            length_bins
        )
        medians = [
            np.median(cosines[length_bins == length_bin]) for length_bin in log_lengths
        ]
    curve_columns = (
        pa.array([values] * len(centroids), pa.list_(pa.float64()))
        for values in (log_lengths, medians)
    )
    columns = [
        examples["lang"][: len(centroids)],
        pa.array(centroids, pa.list_(pa.float32())),
        *curve_columns,
    ]
    return pa.table(columns, ["lang", "centroid", "log_lengths", "usual_cosines"])
