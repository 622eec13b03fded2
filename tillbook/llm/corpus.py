"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import map_lookup
from tillbook.llm.arrays import iter_text_chunks, count_unique
from tillbook.storage import checkpoint

# Maximum size of a lookup table that is broadcast to avoid shuffling the texts.
MAX_BROADCAST_BYTES = 64 << 20
# Maximum number of strata, such as languages, in a training sample.
MAX_STRATA = 1_000
# Oversampling factor for the initial sampling pass, which relies on an approximate distinct count.
SAMPLE_MARGIN = 1.25
# A word is a run of digits, lower-case ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def document_key() -> Column:
    """Build a composite key of ID and text hash that distinguishes documents even with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign a fold that is reproducible across engines: the CRC-32 of the ID as a string, modulo ``num_folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % num_folds


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1), so a recomputed row gets the same value."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def split_ascii_words(text: str) -> Column:
    """Split a text column into words, lower-casing only A-Z. Null gives an empty array."""
    lowered = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def broadcast_if_small(lookup: DataFrame, row_bytes: int | Column = 64) -> DataFrame:
    """Checkpoint ``lookup`` and hint a broadcast join if it fits ``MAX_BROADCAST_BYTES``, else a sort-merge join."""
    checkpointed = checkpoint(lookup)
    return checkpointed.hint(
        "broadcast" if fits_broadcast(checkpointed, row_bytes) else "merge"
    )


def fits_broadcast(lookup: DataFrame, row_bytes: int | Column) -> bool:
    """Check whether the total size of the rows is at most ``MAX_BROADCAST_BYTES``."""
    return (lookup.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= MAX_BROADCAST_BYTES


def bounded_sample(df: DataFrame, limit: int, per: str | None = None) -> DataFrame:
    """Sample ``limit`` distinct rows by row hash for each non-null value of ``per``, or all rows if there are fewer.

    Duplicate rows do not affect the sample.
    """
    stratum = F.col(per).cast("string") if per else F.lit("")
    hashed = df.select(
        F.struct("*").alias("row"),
        stratum.alias("stratum"),
        deterministic_uniform("*").alias("draw"),
    )

    def aggregate_by_stratum(input_df: DataFrame, agg_expr: Column) -> dict:
        rows = (
            input_df.dropna(subset="stratum")
            .groupBy("stratum")
            .agg(agg_expr)
            .limit(MAX_STRATA + 1)
            .collect()
        )
        if len(rows) > MAX_STRATA:
            raise ValueError(f"{per} has more than {MAX_STRATA} values")
        return dict(rows)

    # Downsample first, so that only slightly more than ``limit`` rows per stratum are shuffled.
    estimates = aggregate_by_stratum(hashed, F.approx_count_distinct("draw"))
    fractions = {
        name: (SAMPLE_MARGIN * limit + 20) / max(count, 1)
        for name, count in estimates.items()
    } or {"": 1}
    while True:
        candidates = checkpoint(
            hashed.where(
                F.col("draw") < map_lookup("stratum", fractions)
            ).dropDuplicates(["draw"])
        )
        lowest_draws = aggregate_by_stratum(
            candidates, F.slice(F.sort_array(F.collect_list("draw")), 1, limit)
        )
        undersampled = [
            name
            for name, fraction in fractions.items()
            if fraction < 1 and len(lowest_draws.get(name, ())) < limit
        ]
        if not undersampled:
            break
        fractions |= {name: 4 * fractions[name] for name in undersampled}
    thresholds = {
        name: max(lowest_draws.get(name, ()), default=-1.0) for name in fractions
    }
    return candidates.where(F.col("draw") <= map_lookup("stratum", thresholds)).select(
        "row.*"
    )


def apply_text_udf(
    text_col: str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in chunks of whole texts. Nulls are passed as empty strings."""

    @F.arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    # Mark the UDF nondeterministic, or Catalyst inlines it into every filter on its result and evaluates it twice.
    return apply.asNondeterministic()(F.col(text_col).cast("string"))


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing columns with the same names and leaving the rest unchanged."""
    return flatten_packed_rows(
        df.select(F.struct("*").alias("row"), fields.alias("added"))
    )


def flatten_packed_rows(packed: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``added`` structs into columns. ``added`` takes precedence on name conflicts."""
    added_names = {name.lower() for name in packed.schema["added"].dataType.names}
    retained_names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in retained_names), "added.*"
    )


def compute_document_frequencies(
    docs: DataFrame, extract_features: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Count the ``documents`` containing each ``feature``. ``extract_features`` must deduplicate within each text."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                features, doc_counts = count_unique(extract_features(chunk))
                yield pa.record_batch(
                    {"feature": features.astype(np.int64), "documents": doc_counts}
                )

    counts = docs.select(F.col("text").cast("string")).mapInArrow(
        count_features, "feature long, documents long"
    )
    return counts.groupBy("feature").agg(F.sum("documents").alias("documents"))
