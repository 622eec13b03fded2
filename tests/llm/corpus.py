"""Helpers for building small test corpora. All texts, words and languages are synthetic."""

import random
from importlib.resources import files

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.literals import literal_table

SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni nu ra ri ru".split(),
    "ös": "ös sch ber gel ung zer wöl ech dem feh".split(),
    "ру": "ру ло да ми ве ст но жи ка ты".split(),
}
# Names of the operators' intermediate columns, plus one name that requires quoting.
INTERNAL_COLUMN_NAMES = "row key added salt node hash digest words chunk cell slot bytes depth score turns a.b".split()


def generate_text(seed: int, n_words: int, language: str = "ka") -> str:
    """Generate random words in one of the synthetic languages."""
    rng = random.Random(f"{seed}{language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace randomly chosen words in the text with unique tokens."""
    words, rng = text.split(), random.Random(seed)
    for edit_index in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit_index}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns whose names collide with the operators' internal ones."""
    df = literal_table(spark, rows, schema)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in INTERNAL_COLUMN_NAMES
            if name not in df.columns
        }
    )


def run_reference_sql(sample_dir: str, job_name: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the expected result."""
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {view} AS FROM '{sample_dir}/{view}.parquet'")
        return connection.sql(
            (files("tillbook.llm") / "sql" / f"{job_name}.sql").read_text()
        ).to_arrow_table()
