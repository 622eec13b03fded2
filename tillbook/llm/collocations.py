"""Collocation mining: find phrases whose parts tend to co-occur, as candidates for multi-word tokens."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.phrase_counts import frequent_phrases
from tillbook.operators.skew import hot_keys, salted_join, shuffle_partitions
from tillbook.storage import checkpoint

SCORE_SCALE = 1_000_000
# Fan-in of the top-k reduction: each round divides the bucket count by this, until each language has one bucket.
TOP_K_BUCKETS = 16


def mine_collocations(
    docs: DataFrame,
    top: int = 2_000,
    min_count: int = 10,
    max_words: int = 3,
    absorbed_percent: int = 50,
) -> DataFrame:
    """Return the ``top`` multi-word phrases from ``frequent_phrases`` for each ``lang``, with their ``rank``.

    A ``phrase`` that occurs ``count`` times is split into two parts that occur ``left_count`` and ``right_count``
    times. Its ``score`` is the minimum over all splits of count² / (left_count * right_count), in millionths and
    rounded down; ties use the earliest split. A phrase is absorbed, and excluded, if a longer frequent phrase that
    contains it accounts for at least ``absorbed_percent`` of its occurrences. Ranking ties are broken by count, then
    by the phrase's byte order. ``n_words`` is the language's total word count.

    Nulls, duplicate rows, long texts, extra columns and empty tables are handled as in ``frequent_phrases``.
    """
    counts = checkpoint(frequent_phrases(docs, min_count, max_words))
    word_totals = counts.where("phrase = ''").selectExpr("lang", "count AS n_words")
    ranked = _rank_top_phrases(
        score_phrases(counts, max_words, absorbed_percent), top
    ).join(word_totals, "lang")
    return ranked.select(
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "n_words",
        "score",
    )


def score_phrases(
    counts: DataFrame, max_words: int = 3, absorbed_percent: int = 50
) -> DataFrame:
    """Score each non-absorbed phrase by its lowest-scoring split, using exact 38-digit decimal arithmetic."""
    parts = (
        counts.where("contains(phrase, ' ')")
        .withColumn("length", F.expr("size(split(phrase, ' '))"))
        .withColumn("cut", F.expr("explode(sequence(1, length - 1))"))
        .selectExpr(
            "*",
            "stack(2, true, substring_index(phrase, ' ', cut), false, substring_index(phrase, ' ', cut - length))"
            " AS (is_left, part)",
        )
    )
    # Salt the join to handle skew: a word such as "the" appears in a large share of all phrases.
    join_key = F.xxhash64("lang", "part")
    parts = parts.withColumn("key", join_key)
    part_counts = counts.selectExpr(
        "lang", "phrase AS part", "count AS part_count"
    ).withColumn("key", join_key)
    joined = salted_join(
        parts,
        part_counts,
        ["key", "lang", "part"],
        hot_keys(parts, "key")["key"],
        spread_by="phrase",
    )

    # Emit two rows per match: the part's count, keyed by phrase, and an absorption marker, keyed by part. Checking
    # prefixes and suffixes is enough, since any subphrase is a prefix or suffix of a phrase at least as frequent.
    is_absorbed = f"100 * CAST(count AS decimal(19)) >= {absorbed_percent} * CAST(part_count AS decimal(19))"
    stacked = joined.selectExpr(
        "lang",
        f"""stack(2, phrase, count, if(is_left, cut, -cut),
            if({is_absorbed} AND contains(part, ' '), part, NULL), part_count, 0) AS (phrase, count, side)""",
        "part_count",
    )
    splits = range(1, max_words)
    sides = {f"left_{split}": split for split in splits} | {
        f"right_{split}": -split for split in splits
    }
    phrases = (
        stacked.where("phrase IS NOT NULL")
        .groupBy("lang", "phrase", "count")
        .agg(
            F.expr("bool_or(side = 0) AS absorbed"),
            *(
                F.expr(f"max(if(side = {side}, part_count, NULL)) AS {name}")
                for name, side in sides.items()
            ),
        )
    )

    def build_score_sql(split: int) -> str:
        left, right = f"left_{split}", f"right_{split}"
        score = f"CAST(count AS decimal(19)) * count * {SCORE_SCALE} div (CAST({left} AS decimal(19)) * {right})"
        return f"if({left} > 0, struct({score} AS score, {split}, {left} AS left_count, {right} AS right_count), NULL)"

    min_score_split = F.expr(f"least({', '.join(map(build_score_sql, splits))}, NULL)")
    scored = phrases.where("NOT absorbed").withColumn("weakest", min_score_split)
    return scored.select(
        "lang",
        "phrase",
        "count",
        "weakest.left_count",
        "weakest.right_count",
        "weakest.score",
    )


def _rank_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Rank phrases with a multi-stage top-k over hash buckets, so no single task sorts all of a large language."""
    num_buckets = shuffle_partitions(scored.sparkSession)
    while True:
        bucket_cols = (
            [F.pmod(F.hash("phrase"), F.lit(num_buckets))] if num_buckets > 1 else []
        )
        window = Window.partitionBy("lang", *bucket_cols).orderBy(
            F.desc("score"), F.desc("count"), "phrase"
        )
        scored = scored.withColumn(
            "rank", F.row_number().over(window).cast("long")
        ).where(F.col("rank") <= top)
        if num_buckets == 1:
            return scored
        num_buckets = -(-num_buckets // TOP_K_BUCKETS)
