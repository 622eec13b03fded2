from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, table
from tests.support import list_data_files, values
from tillbook.llm.jobs import document_shards
from tillbook.llm.sharding import assign_shards, write_shards


def compute_reference_shards(
    rows: list[tuple], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if len(rows) < 2 or sum(size for _, _, size in rows) <= max_bytes:
        return {doc_id: f"h{prefix}" for doc_id, _, _ in rows}
    halves = [
        (
            [row for row in rows if row[1].startswith(prefix + bit)],
            max_bytes,
            prefix + bit,
        )
        for bit in "01"
    ]
    return compute_reference_shards(*halves[0]) | compute_reference_shards(*halves[1])


def test_splits_only_oversized_buckets(spark):
    docs = table(
        spark,
        [(n, generate_text(n, 1 + n % 9, "ös")) for n in range(1_500)]
        + [(2_000, generate_text(0, 30_000))],
    )
    hashed_df = docs.select(
        "doc_id",
        F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0"),
        F.octet_length("text"),
    )
    expected = compute_reference_shards(hashed_df.collect(), 9_000)
    assert len({len(shard) for shard in expected.values()}) > 3
    assert dict(values(assign_shards(docs, 9_000), "doc_id", "shard")) == expected


def test_written_shards_preserve_edge_case_rows_and_respect_size_limit(spark, tmp_path):
    rows = [(n, generate_text(n, 5)) for n in range(30)] + [(7, "the same row")] * 150
    rows += [
        (None, "no id"),
        (None, None),
        (40, None),
        (41, ""),
        (42, "x" * 5_000),
        (42, "x" * 5_000),
    ]
    written_df = write_shards(table(spark, rows).coalesce(2), f"{tmp_path}/shards", 300)
    assert Counter(values(written_df, "doc_id", "text", "hash")) == Counter(
        (*row, "extra") for row in rows
    )
    shard_stats = (
        written_df.groupBy("shard").agg(F.sum("n_bytes"), F.count("*")).collect()
    )
    assert all(size <= 300 or count == 1 for _, size, count in shard_stats)
    assert len(list_data_files(tmp_path / "shards")) == len(shard_stats)


def test_shards_per_partition_are_bounded(spark):
    sharded_df = assign_shards(
        table(spark, [(n, generate_text(n, 10)) for n in range(600)]), 1_000
    )
    partition_stats_df = sharded_df.groupBy(F.spark_partition_id()).agg(
        F.count_distinct("shard").alias("shards")
    )
    shard_counts = [count for (count,) in values(partition_stats_df, "shards")]
    assert sum(shard_counts) > 40 and max(shard_counts) <= 6


def test_writes_each_document_exactly_once(spark, sample_dir, tmp_path):
    expected_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", F.octet_length("text")
    )
    assert values(
        document_shards(spark, sample_dir, tmp_path), "doc_id", "n_bytes"
    ) == values(expected_df)


def test_overwrites_existing_output_columns(spark):
    docs = table(spark, [(1, "é")]).withColumns(
        dict.fromkeys(["shard", "depth", "n_bytes"], F.lit("clash"))
    )
    assert values(assign_shards(docs), "shard", "depth", "n_bytes") == [("h", 0, 2)]


def test_small_and_empty_tables(spark, tmp_path):
    assert values(
        assign_shards(table(spark, [(1, "é")])), "shard", "depth", "n_bytes"
    ) == [("h", 0, 2)]
    assert write_shards(table(spark, []), f"{tmp_path}/shards").count() == 0
