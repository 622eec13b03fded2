"""Streaming ingestion: deduplicated receipt lines, and movements parsed from JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import any_of, first_match
from tillbook.functions.dates import business_date, load_month, month_of
from tillbook.functions.json import is_valid_json
from tillbook.operators.frames import cast_to_schema
from tillbook.operators.key_ranges import key_range_filter
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.sinks import read_table, rebalance
from tillbook.sources.tables import Sources, build_file_stream_reader
from tillbook.storage import resolve_output_folder
from tillbook.streaming.batches import (
    BatchLog,
    for_each_batch,
    get_distinct_months,
    run_available_now,
)

_LINE_SCHEMA = """id bigint, country string, order_id bigint, product_id bigint, create_uid bigint,
    create_date timestamp_ntz, qty decimal(18,4), price_subtotal decimal(18,2), loaded_at timestamp_ntz,
    business_date date"""
# A movement missing any of these fields cannot be reported.
REQUIRED_MOVEMENT_FIELDS = ("c_localidad", "c_concepto", "f_fecha", "total")


def stream_line_dedup(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write each streamed receipt line exactly once, partitioned by country, however late a duplicate arrives.

    A retried load duplicates entire rows, including ``loaded_at``, so a batch is deduplicated only against
    existing lines in the same load months and ID ranges.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_line_dedup"
    line_log = BatchLog(spark, f"{folder}/lines", _LINE_SCHEMA, outer="country")
    stream = Sources(spark, source_dir).stream("pos_order_line", files_per_batch)

    def append_new_lines(lines: DataFrame, batch_id: int) -> None:
        new_lines = lines.distinct()
        if batch_id > 0:
            existing_lines = line_log.before(
                batch_id, get_distinct_months(lines)
            ).where(key_range_filter("id", lines.select("id")))
            new_lines = new_lines.join(existing_lines, "id", "left_anti")
        new_lines = new_lines.withColumns(
            {"business_date": business_date("create_date"), "batch": F.lit(batch_id)}
        )
        line_log.append(rebalance(new_lines, ["country", "month"]))

    for_each_batch(stream.withColumn("month", load_month()), folder, append_new_lines)
    return line_log.read().drop("month", "batch")


def ingest_movement_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the transaction log's JSON Lines files from ``source_dir``.

    Valid records are appended as typed rows to the ``accepted`` partition. Records that are ``malformed`` or
    ``incomplete`` go to ``quarantine`` with their raw text. Each run processes only new files, and
    returns the row count and total of all ingested records per status, location, concept and month.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/movement_files"
    records = parse_movements(
        build_file_stream_reader(spark, files_per_batch).text(source_dir)
    ).withColumns(
        {
            "result": F.expr("if(status = 'accepted', status, 'quarantine')"),
            "raw_text": F.expr("if(status = 'accepted', NULL, raw_text)"),
        }
    )
    path = f"{folder}/records"
    run_available_now(
        records.writeStream.format("parquet")
        .partitionBy("result")
        .option("path", path),
        folder,
    )
    ingested_records = read_table(spark, path, records.schema)
    counts = ingested_records.groupBy(
        "status", "c_localidad", "c_concepto", month_of("f_fecha").alias("month")
    ).agg(F.expr("count(*) AS row_count"), F.expr("coalesce(sum(total), 0) AS total"))
    return cast_to_schema(
        counts,
        "status string, c_localidad string, c_concepto string, month date, row_count bigint, total decimal(18,2)",
    )


def parse_movements(raw_df: DataFrame) -> DataFrame:
    """Parse the JSON strings in ``value`` into typed movements with ``status`` and ``raw_text`` columns."""
    is_incomplete = any_of(
        F.isnull(f"record.{field}") for field in REQUIRED_MOVEMENT_FIELDS
    )
    status = first_match(
        {"malformed": ~F.col("is_json"), "incomplete": is_incomplete},
        otherwise="accepted",
    )
    return (
        raw_df.withColumn("is_json", is_valid_json("value"))
        .withColumn(
            "record",
            F.when(F.col("is_json"), F.from_json("value", SCHEMAS["branch_movement"])),
        )
        .select("record.*", status.alias("status"), F.col("value").alias("raw_text"))
    )
