"""Backfill a report for many run dates in a single pass over the sources.

Each backfill writes one partition per report and run date and records the completed dates. When restarted
on the same output folder, it computes only the missing dates. A date is not complete until the source's load
watermark passes its run time, so an open day or month is recomputed until it closes.
The watermark is read once per table and ignores loads after ``as_of`` (the current time).
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.flat import get_sale_movements
from tillbook.facts.pos import (
    STORE_KEYS,
    get_pos_lines,
    join_order_and_store,
    prefilter_orders_by_lines,
)
from tillbook.functions.dates import month_of
from tillbook.functions.measures import average_ticket, growth_pct
from tillbook.operators.frames import union_by_name, sum_by, cast_to_schema
from tillbook.operators.literals import literal_table
from tillbook.operators.periods import (
    RUN_PERIOD_KEYS,
    with_business_date,
    period_totals,
)
from tillbook.operators.totals import number_rows
from tillbook.plans import catalog
from tillbook.plans.calendar import (
    FIRST_RUN_DATE,
    LAST_RUN_DATE,
    ONE_DAY,
    Calendar,
    month_end,
    run_dates,
)
from tillbook.plans.spec import TILL_MODELS
from tillbook.reports.figures import store_figures
from tillbook.reports.mail import FAILED
from tillbook.reports.outbox import Outbox
from tillbook.reports.rows import build_report_calendar
from tillbook.reports.runs import publish_all, raise_failures
from tillbook.rules import CUTOFF_HOUR
from tillbook.session import map_concurrently
from tillbook.sources.sinks import read_partitions, read_table, replace_partitions
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint, resolve_output_folder

# The source table that provides the load watermark for each model.
_MAIN_TABLES = dict.fromkeys(TILL_MODELS, "pos_order_line") | {
    "flat_invoices": "flat_invoice",
    "movements": "branch_movement",
    "ledger_documents": "ledger_document",
    "journal_postings": "journal_entry",
}


def backfill_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first: date = FIRST_RUN_DATE,
    last: date = LAST_RUN_DATE,
    cadence: str = "monthly",
    report: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish all reports of a cadence, or only ``report``, with totals and emails for each run date."""
    if report is not None and report not in catalog.REPORTS:
        raise ValueError(
            f"unknown report {report!r}; choose from {', '.join(catalog.REPORTS)}"
        )
    dates = run_dates(first, last, cadence)
    sources = Sources(spark, source_dir)
    outbox = Outbox(spark, output_dir)
    specs = [catalog.REPORTS[report]] if report else catalog.SCHEDULE[cadence]
    progress = {
        spec: _BackfillProgress(
            sources, outbox.folder, spec.name, _MAIN_TABLES[spec.model], as_of
        )
        for spec in specs
    }
    pending_dates = {
        spec: missing_dates
        for spec in specs
        if (missing_dates := progress[spec].missing(dates))
    }
    failures = publish_all(outbox, sources, pending_dates)
    statuses = outbox.statuses([spec.name for spec in pending_dates], dates)
    written_dates = {
        spec: [day for day in days if statuses[spec.name, day] != FAILED]
        for spec, days in pending_dates.items()
    }
    map_concurrently(
        spark, lambda spec: progress[spec].record(written_dates[spec]), written_dates
    )
    raise_failures(failures)
    return union_by_name(
        outbox.rows(spec.name, dates).select(F.lit(spec.name).alias("report"), "*")
        for spec in specs
    )


def backfill_ticket_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first: date = FIRST_RUN_DATE,
    last: date = LAST_RUN_DATE,
    cadence: str = "daily",
    as_of: datetime | None = None,
) -> DataFrame:
    """Backfill the daily and month-to-date average ticket rows for every POS store and run date."""
    sources = Sources(spark, source_dir)

    def build_rows(dates: Sequence[date]) -> DataFrame:
        calendar = Calendar(dates)
        lines = with_business_date(
            get_pos_lines(sources), "line_ts", calendar, CUTOFF_HOUR
        )
        orders = checkpoint(sum_by(lines, ["order_id", "country", "business_date"]))
        receipts = join_order_and_store(
            orders, prefilter_orders_by_lines(orders, sources)
        )
        totals = period_totals(
            receipts, calendar, STORE_KEYS, invoices=True, document_unit_places=2
        )
        numbered_rows = number_rows(totals, [*RUN_PERIOD_KEYS, "country"], ["store"])
        return numbered_rows.withColumn(
            "ticket", average_ticket("sales", "invoices", "zero")
        )

    schema = """run_date date, period string, country string, store string, row_no int, sales decimal(18,2),
        units decimal(18,2), invoices bigint, ticket bigint"""
    progress = _BackfillProgress(
        sources,
        resolve_output_folder(spark, output_dir),
        "till_tickets",
        "pos_order_line",
        as_of,
    )
    return progress.fill(run_dates(first, last, cadence), build_rows, schema)


def backfill_yoy_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first: date = FIRST_RUN_DATE,
    last: date = LAST_RUN_DATE,
    cadence: str = "daily",
    as_of: datetime | None = None,
) -> DataFrame:
    """Backfill Costa Rica's year-over-year store rows for every run date, including leap day."""
    sources = Sources(spark, source_dir)
    spec = catalog.CR

    def build_rows(dates: Sequence[date]) -> DataFrame:
        growth_columns = {
            f"{measure}_growth": growth_pct(measure, f"{measure}_ly", spec.growth)
            for measure in ("sales", "units")
        }
        return (
            store_figures(sources, spec, build_report_calendar(spec, dates))
            .fillna(0)
            .withColumns(growth_columns)
        )

    schema = """run_date date, period string, store string, sales decimal(18,2), sales_ly decimal(18,2),
        units decimal(18,4), units_ly decimal(18,4), sales_growth decimal(18,2), units_growth decimal(18,2)"""
    progress = _BackfillProgress(
        sources,
        resolve_output_folder(spark, output_dir),
        "cr_stores",
        "ledger_document",
        as_of,
    )
    return progress.fill(run_dates(first, last, cadence), build_rows, schema)


def backfill_month_close(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first: date | None = None,
    last: date | None = None,
    cadence: str = "monthly",
    as_of: datetime | None = None,
) -> DataFrame:
    """Backfill Venezuela's month-end close: active branches year over year, with uplifted and plain average tickets.

    If ``first`` and ``last`` are omitted, every month with sales is reported, including the open month to date.
    """
    sources = Sources(spark, source_dir)
    spec = catalog.VE
    if first and last:
        dates = run_dates(first, last, cadence)
    else:
        months = sorted(
            get_sale_movements(sources)
            .select(month_of("business_date"))
            .dropna()
            .distinct()
            .collect()
        )
        run_dates_per_month = (
            run_dates(month + ONE_DAY, month_end(month) + ONE_DAY, cadence)
            for (month,) in months
        )
        dates = [
            day
            for days in run_dates_per_month
            for day in days
            if (first or day) <= day <= (last or day)
        ]

    def build_rows(dates: Sequence[date]) -> DataFrame:
        store_metrics = store_figures(
            sources, spec, Calendar(dates, periods=["mtd"], with_prior=True)
        )
        return store_metrics.fillna(0).withColumns(
            {
                "uplifted_ticket": F.col("ticket"),
                "plain_ticket": average_ticket("sales", "invoices", places=2),
                "sales_growth": growth_pct("sales", "sales_ly", spec.growth),
            }
        )

    schema = """run_date date, store string, locations bigint, sales decimal(18,2), sales_ly decimal(18,2),
        units decimal(18,4), invoices bigint, uplifted_ticket bigint, plain_ticket decimal(18,2),
        sales_growth decimal(18,2)"""
    progress = _BackfillProgress(
        sources,
        resolve_output_folder(spark, output_dir),
        "ve_month_close",
        "branch_movement",
        as_of,
    )
    return progress.fill(dates, build_rows, schema)


class _BackfillProgress:
    """Tracks the completed run dates of a backfill."""

    def __init__(
        self,
        sources: Sources,
        folder: str,
        report: str,
        main_table: str,
        as_of: datetime | None,
    ):
        self._sources = sources
        self._main_table = main_table
        self._as_of = as_of
        self._rows = f"{folder}/backfill/rows/report={report}"
        self._finished = f"{folder}/backfill/finished/report={report}"

    def missing(self, dates: Sequence[date]) -> list[date]:
        """Return the ``dates`` not yet marked complete."""
        completed_dates = {
            row.run_date
            for row in read_table(
                self._sources.spark, self._finished, "run_date date"
            ).collect()
        }
        return [day for day in dates if day not in completed_dates]

    def record(self, written_dates: Sequence[date]) -> None:
        """Mark written dates as complete if the watermark has passed their run time, even if they have no rows."""
        next_run = self._sources.frontier(self._main_table).next_run(self._as_of)
        if closed_dates := [(day,) for day in written_dates if day < next_run]:
            completed_df = literal_table(
                self._sources.spark, closed_dates, "run_date date"
            )
            completed_df.coalesce(1).write.mode("append").parquet(self._finished)

    def fill(
        self,
        dates: Sequence[date],
        build_rows: Callable[[Sequence[date]], DataFrame],
        schema: str,
    ) -> DataFrame:
        """Build, write and record the missing dates, then return the stored rows for all ``dates``.

        If the job is interrupted between writing and recording, the next run simply overwrites those partitions.
        """
        if missing_dates := self.missing(dates):
            replace_partitions(
                cast_to_schema(build_rows(missing_dates), schema),
                self._rows,
                "run_date",
                missing_dates,
            )
            self.record(missing_dates)
        return read_partitions(
            self._sources.spark, self._rows, schema, "run_date", dates
        )
