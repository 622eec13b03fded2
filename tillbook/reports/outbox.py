"""Publish reports to the output folder. Each dataset is partitioned by report and run date::

    rows/report=<name>/run_date=<date>/       the report's rows and totals, as Parquet
    mail/report=<name>/run_date=<date>/       one UTF-8 file: the HTML document, or an error notice
    outcomes/report=<name>/run_date=<date>/   status, subject and counts, as Parquet

The outcome is written last and acts as a completion marker, so a mailer can pick up any run that has one. Scheduled
runs write the same rows, but send them once per cadence: see ``tillbook.reports.deliveries``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import cast_to_schema
from tillbook.operators.literals import literal_table
from tillbook.operators.observed import write_with_metrics
from tillbook.plans.spec import ReportSpec
from tillbook.reports.figures import store_figures
from tillbook.reports.mail import FAILED, build_error_notice, build_mail_renderer
from tillbook.reports.rows import (
    REPORT_ROW_SCHEMA,
    build_report_calendar,
    build_rows_from_figures,
    materialize_run_rates,
)
from tillbook.session import run_jobs_concurrently
from tillbook.sources.sinks import (
    list_partition_folders,
    read_folders,
    read_partitions,
    replace_partitions,
)
from tillbook.sources.tables import Sources
from tillbook.storage import resolve_output_folder

OUTCOME_SCHEMA = """
    run_date date, status string, subject string, has_rate boolean,
    day_rows bigint, mtd_rows bigint, mtd_sales decimal(18,2)
"""


class Outbox:
    """Read and write the published reports under one output folder."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir)

    def publish(
        self, sources: Sources, spec: ReportSpec, run_dates: Sequence[date]
    ) -> DataFrame:
        """Compute a report for the run dates, overwrite their partitions and return the written rows."""
        figures, rates = run_jobs_concurrently(
            self.spark,
            lambda: store_figures(
                sources, spec, build_report_calendar(spec, run_dates)
            ),
            lambda: materialize_run_rates(sources, spec, run_dates),
        )
        report_rows = build_rows_from_figures(figures, rates, spec)
        written_rows, render = run_jobs_concurrently(
            self.spark,
            lambda: self.write_rows(report_rows, spec.name, run_dates),
            lambda: build_mail_renderer(spec),
        )
        self._deliver(render(written_rows, rates), spec, run_dates)
        return written_rows

    def write_rows(
        self, rows: DataFrame, report: str, run_dates: Sequence[date]
    ) -> DataFrame:
        """Overwrite a report's row partitions for the run dates, and read them back."""
        replace_partitions(rows, self._path("rows", report), "run_date", run_dates)
        return self.rows(report, run_dates)

    def publish_failure(
        self, spec: ReportSpec, run_dates: Sequence[date], reason: str
    ) -> None:
        """Write an error notice for each run date of a report that could not be computed."""
        failures = literal_table(
            self.spark,
            [(day, FAILED, reason) for day in run_dates],
            "run_date date, status string, reason string",
        )
        self._deliver(
            failures.withColumns(build_error_notice(spec, F.col("reason"))),
            spec,
            run_dates,
        )

    def rows(self, report: str, run_dates: Sequence[date]) -> DataFrame:
        """Read a report's published rows for the run dates."""
        return read_partitions(
            self.spark,
            self._path("rows", report),
            REPORT_ROW_SCHEMA,
            "run_date",
            run_dates,
        )

    def outcomes(self, reports: Sequence[str], run_dates: Sequence[date]) -> DataFrame:
        """Read the existing outcomes for the given reports and run dates, with a ``report`` column."""
        folders = self._folders("outcomes", reports, run_dates)
        return read_folders(
            self.spark,
            f"{self.folder}/outcomes",
            folders,
            f"report string, {OUTCOME_SCHEMA}",
        )

    def statuses(
        self, reports: Sequence[str], run_dates: Sequence[date]
    ) -> dict[tuple[str, date], str]:
        """Return the status of each existing outcome, keyed by ``(report, run_date)``."""
        outcomes = self.outcomes(reports, run_dates).selectExpr(
            "report", "run_date", "status"
        )
        return {(report, day): status for report, day, status in outcomes.collect()}

    def _deliver(
        self, mails: DataFrame, spec: ReportSpec, run_dates: Sequence[date]
    ) -> None:
        def write_documents(rendered_mails: DataFrame) -> None:
            documents = rendered_mails.select("run_date", "html")
            replace_partitions(
                documents, self._path("mail", spec.name), "run_date", run_dates, "text"
            )

        # There is one outcome per run date, and collect_set deduplicates them if a task is retried.
        mails = cast_to_schema(
            mails, f"{OUTCOME_SCHEMA}, html string", missing_as_null=True
        )
        _, metrics = write_with_metrics(
            mails,
            write_documents,
            {"outcomes": F.collect_set(F.struct(*mails.columns[:-1]))},
        )
        outcomes = literal_table(self.spark, metrics["outcomes"], OUTCOME_SCHEMA)
        replace_partitions(
            outcomes, self._path("outcomes", spec.name), "run_date", run_dates
        )

    def _folders(
        self, dataset: str, reports: Sequence[str], run_dates: Sequence[date]
    ) -> list[str]:
        return [
            folder
            for report in reports
            for folder in list_partition_folders(
                self.spark, self._path(dataset, report), "run_date", run_dates
            )
        ]

    def _path(self, dataset: str, report: str) -> str:
        return f"{self.folder}/{dataset}/report={report}"
