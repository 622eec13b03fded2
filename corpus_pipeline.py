"""Build training shards from raw documents: language filter, near-duplicate removal, decontamination, mixing, sharding.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py hdfs:///lake hdfs:///corpus

The source directory contains ``documents.parquet`` and ``benchmark.parquet``. Each stage writes Parquet that the next
stage reads back, so losing an executor only reruns its own tasks, and intermediate results can be inspected.

Every stage returns empty output for empty input, processes texts without truncation, and passes through any columns
that are not part of the ``documents`` schema.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.corpus import read_table
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.language import drop_unidentified, train_language_model
from tillbook.llm.mixing import sample_mixture
from tillbook.llm.sharding import assign_shards
from tillbook.session import build_session
from tillbook.storage import resolve_output_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in ``lang``, or that have no text or no letters.

    A null ``lang`` is filled with the predicted language. If the whole column is null, there are no training labels:
    the stage warns and keeps every text that contains a letter. Duplicate rows are kept or dropped together.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the smallest id (nulls last) in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, including all duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default data mixture. A null source or language forms its own group; texts without words are dropped.

    Duplicate rows are kept or dropped together.
    """
    return sample_mixture(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard all rows, including nulls and duplicates; adds or replaces ``shard``, ``depth`` and ``n_bytes``."""
    return assign_shards(docs).sortWithinPartitions("shard")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the stages on ``documents``. Each writes a new directory named after it; the last has one file per shard."""
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(
            f"{output_root}/{name}", partitionBy="shard" if stage is shard else None
        )
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run_pipeline(build_session(), *sys.argv[1:])
