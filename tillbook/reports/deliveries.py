"""Email deliveries for scheduled runs. Cadences have different recipients, so each gets its own copy of a report.

Each dataset has one partition ``run_date=<date>/cadence=<cadence>/country=<country>`` per delivery::

    delivery_records/   the report, its status, counts, subject and HTML, as Parquet
    deliveries/         one UTF-8 file: the document, or the notice that a period is empty
    failures/           one UTF-8 file: the notice that the report could not be computed

The record is the source of truth: a recorded delivery is never recomputed unless it failed. The file is a copy of
the record's HTML and is written only if missing. Partitions under ``deliveries`` are therefore write-once, even if
a run is interrupted, and a mailer can safely send every new one.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import union_by_name, cast_to_schema
from tillbook.operators.literals import literal_table
from tillbook.plans.catalog import UNCHECKED_CADENCES, DueReport
from tillbook.plans.spec import ReportSpec
from tillbook.reports.mail import FAILED, build_error_notice, render_mails
from tillbook.reports.outbox import OUTCOME_SCHEMA
from tillbook.sources.sinks import partition_writer, read_folders
from tillbook.storage import exists

KEY = ("run_date", "cadence", "country")
RECORD_SCHEMA = (
    f"cadence string, country string, report string, {OUTCOME_SCHEMA}, html string"
)

_DELIVERY_SCHEMA = "run_date date, cadence string, country string, report string"


class Deliveries:
    """Reads and writes the delivery records and email files under an output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def finished(self, due: Collection[DueReport]) -> dict[DueReport, bool]:
        """Map each delivery in ``due`` that has a non-failed record to whether it had an exchange rate.

        Also writes any email files left missing by an interrupted run.
        """
        records = (
            self.records(due)
            .where(F.col("status") != FAILED)
            .select(*KEY, "has_rate")
            .collect()
        )
        has_rate_by_key = {tuple(key): has_rate for *key, has_rate in records}
        completed = {
            delivery: has_rate_by_key[_delivery_key(delivery)]
            for delivery in due
            if _delivery_key(delivery) in has_rate_by_key
        }
        self._copy_missing_files(completed)
        return completed

    def deliver(
        self, due: Collection[DueReport], rows: DataFrame, has_rate: Mapping[date, bool]
    ) -> None:
        """Render the emails with ``render_deliveries``, then write their records and files."""
        self._record(render_deliveries(due, rows, has_rate))
        self._copy_missing_files(due)

    def report_failure(self, due: Collection[DueReport], reason: str) -> None:
        """Mark one report's deliveries as failed and write an error notice for each, skipping completed ones."""
        if failed := list(set(due).difference(self.finished(due))):
            notice_columns = {
                "status": F.lit(FAILED),
                **build_error_notice(failed[0].spec, F.lit(reason)),
            }
            notices = self.table(failed).withColumns(notice_columns)
            self._write_files(notices, "failures")
            self._record(notices)

    def table(self, due: Iterable[DueReport]) -> DataFrame:
        """Build a DataFrame with the key columns and ``report`` name of each delivery."""
        return literal_table(
            self.spark,
            [(*_delivery_key(delivery), delivery.spec.name) for delivery in due],
            _DELIVERY_SCHEMA,
        )

    def without_file(self, due: Iterable[DueReport]) -> list[DueReport]:
        """Return the deliveries in ``due`` that have no email file to send."""
        return [
            delivery
            for delivery in due
            if not exists(self.spark, self._path("deliveries", delivery))
        ]

    def records(self, due: Iterable[DueReport]) -> DataFrame:
        """Read the existing records for the given deliveries."""
        partition_paths = (self._path("delivery_records", delivery) for delivery in due)
        existing_paths = [path for path in partition_paths if exists(self.spark, path)]
        return read_folders(
            self.spark, f"{self.folder}/delivery_records", existing_paths, RECORD_SCHEMA
        )

    def _record(self, emails: DataFrame) -> None:
        partition_writer(
            cast_to_schema(emails, RECORD_SCHEMA, missing_as_null=True), KEY
        ).parquet(f"{self.folder}/delivery_records")

    def _copy_missing_files(self, recorded_deliveries: Iterable[DueReport]) -> None:
        if missing := self.without_file(recorded_deliveries):
            self._write_files(self.records(missing), "deliveries")

    def _write_files(self, emails: DataFrame, dataset: str) -> None:
        partition_writer(emails.select(*KEY, "html"), KEY).text(
            f"{self.folder}/{dataset}"
        )

    def _path(self, dataset: str, delivery: DueReport) -> str:
        return "/".join(
            [
                self.folder,
                dataset,
                *(
                    f"{name}={value}"
                    for name, value in zip(KEY, _delivery_key(delivery))
                ),
            ]
        )


def render_deliveries(
    due: Iterable[DueReport], rows: DataFrame, has_rate: Mapping[date, bool]
) -> DataFrame:
    """Render one report's emails from its ``rows``, given whether each run date had an exchange rate."""
    runs_by_spec: dict[ReportSpec, list[tuple]] = {}
    for delivery in due:
        # The rows already contain USD amounts, so rendering only checks whether the rate is null.
        run = (
            *_delivery_key(delivery),
            delivery.spec.name,
            has_rate[delivery.run_date] or None,
        )
        runs_by_spec.setdefault(_spec_for_cadence(delivery), []).append(run)
    schema = f"{_DELIVERY_SCHEMA}, rate boolean"
    return union_by_name(
        render_mails(
            rows, literal_table(rows.sparkSession, runs_by_spec[spec], schema), spec
        )
        for spec in runs_by_spec
    )


def group_by_report(due: Iterable[DueReport]) -> dict[ReportSpec, list[DueReport]]:
    """Group deliveries by report spec."""
    grouped = {}
    for delivery in due:
        grouped.setdefault(delivery.spec, []).append(delivery)
    return grouped


def distinct_run_dates(due: Iterable[DueReport]) -> list[date]:
    """Return the sorted distinct run dates of the given deliveries."""
    return sorted({delivery.run_date for delivery in due})


def _delivery_key(delivery: DueReport) -> tuple:
    return delivery.run_date, delivery.cadence, delivery.spec.country


def _spec_for_cadence(delivery: DueReport) -> ReportSpec:
    """Return the delivery's spec, clearing ``required_periods`` for cadences that skip the empty-period check."""
    return (
        replace(delivery.spec, required_periods=())
        if delivery.cadence in UNCHECKED_CADENCES
        else delivery.spec
    )
