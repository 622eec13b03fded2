"""Streaming ledger aggregation, whose state is small enough for Spark's built-in state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.ledger import get_revenue_lines
from tillbook.functions.dates import month_of
from tillbook.operators.frames import sum_by
from tillbook.sources.staged import StagedTable
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint, resolve_output_folder
from tillbook.streaming.batches import for_each_batch, get_distinct_months


def stream_ledger_revenue(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily net revenue per profit centre from the streams of documents and journal entries.

    Journal entries can be backdated arbitrarily, so there is no watermark; the state is one row per centre and day.
    After each batch, all changed days are upserted into the output table, regardless of age.
    """
    sources = Sources(spark, source_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/stream_ledger_revenue"
    table = StagedTable(
        spark,
        f"{folder}/centre_days",
        """country string, centre string, business_date date, sales decimal(18,2), units decimal(18,4),
        line_count bigint, month date""",
        "month",
    )
    keys = ["country", "centre", "business_date"]
    lines = get_revenue_lines(
        sources.stream("ledger_document", files_per_batch),
        sources.stream("journal_entry", files_per_batch),
    )

    def upsert(updates: DataFrame, batch_id: int) -> None:
        # Materialize even an already committed batch, because evaluating it is what advances the state store.
        updates = checkpoint(
            updates.withColumns(
                {"month": month_of("business_date"), "key": F.struct(*keys)}
            )
        )
        if table.needs(f"batch-{batch_id}"):
            existing_df = table.read(get_distinct_months(updates)).withColumn(
                "key", F.struct(*keys)
            )
            table.replace(
                f"batch-{batch_id}",
                existing_df.join(updates, "key", "left_anti").unionByName(updates),
            )

    for_each_batch(
        sum_by(lines.where("business_date IS NOT NULL"), keys), folder, upsert, "update"
    )
    return table.read().drop("month")
