import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run_pipeline
from tests.llm.corpus import replace_random_words, generate_text, table
from tests.support import values
from tillbook.llm import corpus
from tillbook.llm.corpus import bounded_sample

SCHEMA = "doc_id long, text string, lang string, source string"


def write_corpus(spark, data_dir, rows):
    docs = table(spark, rows, SCHEMA).withColumn("n_chars", F.length("text"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(
        spark, [(1, generate_text(-1, 20))], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    clean = [
        (n, generate_text(n, 100, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["ka", "ka", "ös", "ka"] * 60)
    ]
    clean += [
        (300, generate_text(300, 3_000), "ka", "s1"),
        (None, generate_text(301, 100), None, None),
    ]
    unidentified = [
        (400, None, "ka", "s1"),
        (401, "", "ka", "s1"),
        (402, "jumpy vixens quip " * 30, "ka", "s1"),
    ]
    duplicates = [
        clean[0],
        (500, clean[1][1], "ka", "s2"),
        (501, replace_random_words(clean[3][1], 1, 1), "ka", "s2"),
    ]
    contaminated = [
        (600, f"{generate_text(600, 80)} {generate_text(-1, 12)}", "ka", "s1")
    ]
    docs = write_corpus(
        spark, tmp_path, clean + unidentified + duplicates + contaminated
    )

    result_df = run_pipeline(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}") for name, _ in STAGES[:-1]
    ]
    assert all(stage_df.columns == docs.columns for stage_df in stage_dfs)
    for stage_df, expected in zip(
        stage_dfs, [clean + duplicates + contaminated, clean + contaminated, clean]
    ):
        assert values(stage_df, "doc_id") == values(
            table(spark, expected, SCHEMA), "doc_id"
        )
    sampled_rows = values(stage_dfs[-1], "doc_id", "text")
    assert 80 < len(sampled_rows) < 160 and set(sampled_rows) < {
        row[:2] for row in clean
    }
    assert (
        values(result_df.where("shard IS NOT NULL"), "doc_id", "text") == sampled_rows
    )


@pytest.mark.filterwarnings("ignore:no language was learned")
def test_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert run_pipeline(spark, str(tmp_path)).count() == 0


def test_language_id_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = table(
        spark,
        [
            (1, generate_text(1, 20), None, None),
            (2, "123", None, None),
            (3, None, None, None),
        ],
        SCHEMA,
    )
    with pytest.warns(UserWarning, match="no language was learned"):
        assert values(
            dict(STAGES)["language_id"](spark, docs, ""), "doc_id", "lang"
        ) == [(1, None)]


@pytest.mark.parametrize(
    "margin", [corpus.SAMPLE_MARGIN, 0], ids=["first try", "thinned too far"]
)
def test_bounded_sample_fills_every_stratum_despite_duplicates(
    spark, monkeypatch, margin
):
    monkeypatch.setattr(corpus, "SAMPLE_MARGIN", margin)
    stratum_expr = "CASE WHEN id < 3 THEN 'rare' WHEN id < 3000 THEN 'common' ELSE 'repeated' END AS kind"
    df = spark.range(200_000).selectExpr(stratum_expr, "least(id, 3200) AS value")
    stratum_sizes = dict(
        bounded_sample(df, 1_000, per="kind").groupBy("kind").count().collect()
    )
    assert stratum_sizes == {"rare": 3, "common": 1_000, "repeated": 201}
