"""Jobs that run the corpus operators on a folder's ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.collocations import mine_collocations
from tillbook.llm.corpus import broadcast_if_small, assign_fold, read_table
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.exact_dedup import find_exact_duplicates
from tillbook.llm.html_extraction import extract_main_text, train_without_labels
from tillbook.llm.jaccard_join import find_near_duplicates
from tillbook.llm.language import identify_language, train_language_model
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.mixing import add_sampling_columns
from tillbook.llm.sharding import write_shards
from tillbook.llm.suffix_dedup import remove_repeated_passages
from tillbook.llm.token_alignment import align_tokens, score_links
from tillbook.llm.token_encoding import read_vocabularies
from tillbook.llm.toxicity import score_toxicity, train_toxicity_model
from tillbook.storage import resolve_output_folder


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. One fifth of the documents are ``held_out`` of training for evaluation.

    Training is positive-unlabelled: labels supply the confirmed toxic examples, and no document is used as a negative.
    The class prior is taken from the labels if any are clean, and is estimated otherwise.
    """
    is_held_out = assign_fold("doc_id", 5).eqNullSafe(0)
    docs = read_table(spark, folder, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text"
    )
    labels = read_table(spark, folder, "labels").where(~is_held_out)
    labels = labels.groupBy("doc_id").agg(F.max(F.col("toxic") == 1).alias("toxic"))
    (prior,) = labels.agg(F.expr("nullif(avg(int(toxic)), 1)")).first()
    positives = docs.join(
        broadcast_if_small(labels.where("toxic").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    model = train_toxicity_model(positives, docs.where("NOT held_out"), prior)
    return score_toxicity(docs, model).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` of training."""
    is_held_out = assign_fold("doc_id", 3).eqNullSafe(1)
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~is_held_out))
    return identify_language(
        docs.select("doc_id", is_held_out.alias("held_out"), "text"), model
    ).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(pages, train_without_labels(pages))
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_blocks",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        F.col("n_words").cast("long"),
        _total_span_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each document duplicates 50 or more bytes of an earlier one, and hash the remaining text."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated sampling probability in the default mixture, and whether it was sampled."""
    docs_with_sampling = add_sampling_columns(read_table(spark, folder, "documents"))
    return docs_with_sampling.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def document_shards(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards to ``<output_dir>/shards`` and return each document's shard assignment."""
    shard_assignments = write_shards(
        read_table(spark, folder, "documents"),
        f"{resolve_output_folder(spark, output_dir)}/shards",
    )
    return shard_assignments.select("doc_id", "shard", "depth", "n_bytes")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence labels and the word positions of the three always-reported base phrases."""
    scanned = scan_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return scanned.withColumn(
        "base", F.expr("filter(detections, found -> found.always)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(licenses, ',') AS labels",
        "score",
    )


def token_alignments(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's two tokenisations and score the links by their corpus frequency."""
    aligned = align_tokens(
        read_table(spark, folder, "documents"), read_vocabularies(tokenizer_dir)
    )
    alignment_stats = aligned.selectExpr(
        "doc_id",
        "bigint(size(a_ids)) AS n_a",
        "bigint(size(b_ids)) AS n_b",
        "bigint(size(a_cuts)) AS n_groups",
        "n_links",
        "if(groups = '', '', sha2(groups, 256)) AS groups_sha256",
        "links",
    )
    scored = score_links(alignment_stats)
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with phrase, constituent and total word counts."""
    collocations = mine_collocations(read_table(spark, folder, "documents"))
    return collocations.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    )


def _total_span_length(spans_col: str) -> Column:
    return F.expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )
