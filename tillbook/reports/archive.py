"""Archive of the daily reports published at 13:00, and restatements caused by late-arriving lines."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.pos import (
    STORE_DAY_KEYS,
    normalize_pos_lines,
    get_dated_lines,
    aggregate_store_receipts,
    join_order_and_store,
    prefilter_orders_by_lines,
)
from tillbook.functions.dates import business_date, first_run_after, is_in_dates
from tillbook.operators.frames import sum_with_invoices, cast_to_schema
from tillbook.operators.literals import literal_table
from tillbook.plans.calendar import ONE_DAY
from tillbook.sources.arrivals import detect_new_files
from tillbook.sources.staged import StagedTable
from tillbook.sources.state import StateFile
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint, resolve_output_folder
from tillbook.streaming.order_days import OrderDayAggregates

ARCHIVE_SCHEMA = """run_date date, country string, store string, revision int, line_count bigint,
    sales decimal(18,2), units decimal(18,4), invoices bigint"""
MONDAY_FILTER = "weekday(run_date) = 0"


class DayReportArchive:
    """Published daily reports for POS stores, partitioned by run date.

    Each source file is read once and aggregated by order and day; reports are built from those aggregates. A revision
    is not final until the load watermark passes its run time. Until then, every call refreshes it.
    """

    def __init__(self, sources: Sources, folder: str, as_of: datetime | None = None):
        self.sources = sources
        self._folder = f"{folder}/day_report_archive"
        self._as_of = as_of
        self.table = StagedTable(
            sources.spark, self._folder, ARCHIVE_SCHEMA, "run_date"
        )
        self._orders = OrderDayAggregates(sources.spark, f"{self._folder}/order_days")
        self._state = StateFile(sources.spark, f"{self._folder}/progress")

    def publish_as_first_run(self) -> None:
        """Write revision 1 for run dates not yet archived, and refresh the dates that were still open."""
        run_dates = self._run_dates()
        stored_revisions = self._revisions()
        open_from = date.fromisoformat(
            self._state.load().get("open_from", str(date.min))
        )
        self._store(
            {
                day: stored_revisions.get(day, 1)
                for day in run_dates
                if day not in stored_revisions or day >= open_from
            }
        )
        if (next_run := self._orders.frontier().next_run(self._as_of)) > open_from:
            self._remember(open_from=next_run)

    def rerun(self, revision: int, run_date_filter: str) -> None:
        """Recompute and overwrite the run dates matching a SQL predicate on ``run_date``, including late lines.

        Dates already at this revision or a later one are skipped.
        """
        run_dates_df = literal_table(
            self.sources.spark, [(day,) for day in self._run_dates()], "run_date date"
        )
        stored_revisions = self._revisions()
        self._store(
            {
                day: revision
                for (day,) in run_dates_df.where(run_date_filter).collect()
                if stored_revisions.get(day, 0) < revision
            }
        )

    def _run_dates(self) -> set[date]:
        """Ingest new files and return the run dates that have lines. Reload all files if any was replaced."""
        table_name = "pos_order_line"
        file_changes = detect_new_files(
            self._state.load().get("listing", 0),
            self.sources,
            table_name,
            f"{self._folder}/listings",
        )
        if file_changes.lost:
            self._orders.clear()
        if file_changes.lost or file_changes.new_files:
            lines = normalize_pos_lines(
                self.sources.in_files(table_name, file_changes.new_files)
            )
            dated_lines = lines.withColumn("business_date", business_date("line_ts"))
            self._orders.add(
                dated_lines, "line_ts IS NOT NULL", file_changes.listing, self._as_of
            )
            self._remember(listing=file_changes.listing)
        return {day + ONE_DAY for day in self._orders.days()}

    def _revisions(self) -> dict[date, int]:
        """Return the stored revision of each run date.

        Revisions are cached in the state file after each commit, and reread from the table if the job was
        interrupted between the commit and the state update.
        """
        state = self._state.load()
        commit_count = len(self.table.changes())
        if state.get("changes", 0) == commit_count:
            return {
                date.fromisoformat(day): revision
                for day, revision in state.get("revisions", [])
            }
        revisions = dict(
            self.table.read().select("run_date", "revision").distinct().collect()
        )
        self._remember(changes=commit_count, revisions=sorted(revisions.items()))
        return revisions

    def _store(self, target_revisions: Mapping[date, int]) -> None:
        """Compute the target revision of each run date and overwrite the partitions that changed.

        Revision 1 uses only on-time lines; later revisions use all lines.
        """
        if not target_revisions:
            return
        spark = self.sources.spark
        stored_revisions = self._revisions()
        runs = [
            (day - ONE_DAY, day, revision) for day, revision in target_revisions.items()
        ]
        orders = self._orders.read([day for day, _, _ in runs])
        sources = prefilter_orders_by_lines(orders, self.sources)
        runs = F.broadcast(
            literal_table(
                spark, runs, "business_date date, run_date date, revision int"
            )
        )
        receipts = join_order_and_store(
            orders.join(runs, "business_date").where("on_time OR revision > 1"), sources
        )
        reports = checkpoint(
            cast_to_schema(
                sum_with_invoices(receipts, ["run_date", "revision", *STORE_DAY_KEYS]),
                ARCHIVE_SCHEMA,
            )
        )
        changed_rows = reports.subtract(self.table.read(target_revisions))
        if changed_revisions := dict(
            changed_rows.select("run_date", "revision").distinct().collect()
        ):
            commit_count = len(self.table.changes())
            self.table.replace(
                f"change-{commit_count}",
                reports.where(is_in_dates("run_date", changed_revisions)),
            )
            self._remember(
                changes=commit_count + 1,
                revisions=sorted((stored_revisions | changed_revisions).items()),
            )

    def _remember(self, **updates) -> None:
        self._state.save(self._state.load() | updates)


def report_archive_rerun(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    rerun: str = MONDAY_FILTER,
    revision: int = 2,
    as_of: datetime | None = None,
) -> DataFrame:
    """Archive the daily reports as first published, rerun the selected dates, and return the archive.

    ``rerun`` is a SQL predicate on ``run_date``. Only matching partitions are overwritten, each atomically, even if
    the job is interrupted. Later calls are incremental: they read only new files, add new run dates, and refresh
    dates that were still open. Loads after ``as_of`` (the current time) do not advance the watermark.
    """
    archive = DayReportArchive(
        Sources(spark, source_dir), resolve_output_folder(spark, output_dir), as_of
    )
    archive.publish_as_first_run()
    archive.rerun(revision, rerun)
    return archive.table.read()


def late_row_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the store-days restated by late-arriving lines, each with the first run that had complete data."""
    sources = Sources(spark, source_dir)
    lines = get_dated_lines(sources).withColumn(
        "first_seen", first_run_after("loaded_at")
    )
    restatements = (
        aggregate_store_receipts(lines, sources, ["first_seen"])
        .withColumn("on_time", F.expr("first_seen <= business_date + 1"))
        .groupBy(*STORE_DAY_KEYS, "doc")
        .agg(
            F.expr("sum(if(on_time, sales, 0)) AS reported_sales"),
            F.expr("sum(sales) AS final_sales"),
            F.expr("sum(if(on_time, 0, line_count)) AS late_lines"),
            F.expr("bool_or(on_time) AS reported"),
            F.expr("max(first_seen) AS settled_run"),
        )
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            F.expr("sum(reported_sales) AS reported_sales"),
            F.expr("sum(final_sales) AS final_sales"),
            F.expr("count(doc) FILTER (WHERE reported) AS reported_invoices"),
            F.expr("count(doc) AS final_invoices"),
            F.expr("sum(late_lines) AS late_lines"),
            F.expr("max(settled_run) AS settled_run"),
        )
        .where("late_lines > 0")
    )
    return cast_to_schema(
        restatements,
        """country string, store string, business_date date, reported_sales decimal(18,2),
        final_sales decimal(18,2), reported_invoices bigint, final_invoices bigint, late_lines bigint,
        settled_run date""",
    )
