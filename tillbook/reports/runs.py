"""Jobs that publish several reports at once."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.reported_tills import build_long_range_pos_views, with_pos_slices
from tillbook.functions.columns import map_lookup
from tillbook.functions.dates import is_in_dates
from tillbook.operators.frames import union_by_name, cast_to_schema
from tillbook.plans.calendar import (
    DEFAULT_MONDAY,
    DEFAULT_MONTH_START,
    DEFAULT_RUN_DATE,
    as_date,
    dates_between,
)
from tillbook.plans.catalog import DueReport, due_reports
from tillbook.plans.settings import load_settings
from tillbook.plans.spec import ReportSpec
from tillbook.reports.deliveries import Deliveries, group_by_report, distinct_run_dates
from tillbook.reports.outbox import Outbox
from tillbook.reports.rows import (
    build_report_calendar,
    report_rows,
    materialize_run_rates,
)
from tillbook.reports.staleness import get_sources_as_of
from tillbook.session import map_concurrently
from tillbook.sources.sinks import read_partitions, replace_partitions
from tillbook.sources.tables import Sources

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = """run_date date, cadence string, country string, report string, day_rows bigint, mtd_rows bigint,
    mtd_sales decimal(18,2), status string"""


def scheduled_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = (DEFAULT_MONTH_START, DEFAULT_RUN_DATE, DEFAULT_MONDAY),
    cutoff: datetime | None = None,
) -> DataFrame:
    """Publish every report that is due on the run dates, and return the run log.

    Produces one email and one log row per run date, cadence and country. A report that is due under two cadences is
    computed once. Completed deliveries are never recomputed or rewritten, so an interrupted run is safe to
    restart. A failed report gets error notices and does not block the others; the failures are raised together
    after the log is written.

    With a ``cutoff``, only rows loaded up to and including it are read. Reports delivered after a restart then use
    the same loads as those delivered before it.
    """
    run_dates = sorted({as_date(day) for day in run_dates})
    outbox = Outbox(spark, output_dir)
    due_deliveries = due_reports(run_dates)
    records, failures = deliver_pending(
        outbox, get_sources_as_of(Sources(spark, source_dir), cutoff), due_deliveries
    )
    path = f"{outbox.folder}/run_log"
    replace_partitions(
        cast_to_schema(records, RUN_LOG_SCHEMA), path, "run_date", run_dates
    )
    raise_failures(failures)
    return read_partitions(spark, path, RUN_LOG_SCHEMA, "run_date", run_dates)


def report_mail_layouts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_MONDAY,
) -> DataFrame:
    """Render the latest email due on or before ``run_date`` for each of the fourteen reports.

    Ticket reports have two tables and year-over-year reports have six, each with its country's headers, year
    labels and number style.
    """
    run_date = as_date(run_date)
    past_month = dates_between(run_date - timedelta(days=31), run_date)
    latest_deliveries = {
        delivery.spec: delivery
        for day in past_month
        for delivery in reversed(due_reports([day]))
    }
    records, failures = deliver_pending(
        Outbox(spark, output_dir),
        Sources(spark, source_dir),
        latest_deliveries.values(),
    )
    raise_failures(failures)
    return cast_to_schema(
        records.withColumn(
            "layout",
            map_lookup(
                "report", {spec.name: spec.layout for spec in latest_deliveries}
            ),
        ),
        """report string, country string, run_date date, layout string, status string, subject string,
        html string""",
    )


def report_from_settings(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings_file: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish the reports defined in a settings file and return their rows and totals.

    The file is validated before any data is read. If none is given, the bundled example is used. Reports are
    always recomputed, because the settings may have changed since the last run.
    """
    specs = load_settings(settings_file)
    run_dates = [as_date(run_date)]
    outbox = Outbox(spark, output_dir)
    raise_failures(
        publish_all(outbox, Sources(spark, source_dir), dict.fromkeys(specs, run_dates))
    )
    return union_by_name(
        outbox.rows(spec.name, run_dates).select(F.lit(spec.name).alias("report"), "*")
        for spec in specs
    )


def deliver_pending(
    outbox: Outbox, sources: Sources, due_deliveries: Collection[DueReport]
) -> tuple[DataFrame, list[Exception]]:
    """Process pending deliveries. Return the records of all due deliveries and the errors of failed reports."""
    deliveries = Deliveries(outbox.spark, outbox.folder)
    completed = deliveries.finished(due_deliveries)
    pending = group_by_report(
        delivery for delivery in due_deliveries if delivery not in completed
    )
    # Reuse rows already delivered for one cadence, so that the other cadences get the same figures. The email's
    # missing-USD warning must then be based on those rows too, not on the current rate.
    sent_had_rate = {
        (delivery.spec, delivery.run_date): had_rate
        for delivery, had_rate in completed.items()
    }
    pending_dates = {
        spec: distinct_run_dates(report_deliveries)
        for spec, report_deliveries in pending.items()
    }
    to_compute = {
        spec: [day for day in days if (spec, day) not in sent_had_rate]
        for spec, days in pending_dates.items()
    }

    def deliver(sliced_sources: Sources, spec: ReportSpec) -> None:
        rates = materialize_run_rates(sliced_sources, spec, pending_dates[spec])
        if to_compute[spec]:
            computed_df = report_rows(
                sliced_sources,
                spec,
                to_compute[spec],
                rates.where(is_in_dates("run_date", to_compute[spec])),
            )
            outbox.write_rows(computed_df, spec.name, to_compute[spec])
        has_rate = {
            day: sent_had_rate.get((spec, day), rate is not None)
            for day, rate in rates.collect()
        }
        deliveries.deliver(
            pending[spec], outbox.rows(spec.name, pending_dates[spec]), has_rate
        )

    def notify_failure(spec: ReportSpec, reason: str) -> None:
        deliveries.report_failure(pending[spec], reason)

    failures = run_reports(sources, to_compute, deliver, notify_failure)
    return deliveries.records(due_deliveries), failures


def publish_all(
    outbox: Outbox,
    sources: Sources,
    dates_by_report: Mapping[ReportSpec, Sequence[date]],
) -> list[Exception]:
    """Publish each report for all its run dates in one pass, and return the errors of those that failed."""
    return run_reports(
        sources,
        dates_by_report,
        lambda sliced_sources, spec: outbox.publish(
            sliced_sources, spec, dates_by_report[spec]
        ),
        lambda spec, reason: outbox.publish_failure(
            spec, dates_by_report[spec], reason
        ),
    )


def run_reports(
    sources: Sources,
    dates_by_report: Mapping[ReportSpec, Sequence[date]],
    run_report: Callable[[Sources, ReportSpec], object],
    on_failure: Callable[[ReportSpec, str], None] | None = None,
) -> list[Exception]:
    """Run reports concurrently on shared source slices for their run dates, and return the errors of any that fail."""

    def try_run_report(spec: ReportSpec) -> Exception | None:
        try:
            run_report(views.get(spec, sources), spec)
        except Exception as error:
            log.exception("%s failed", spec.name)
            if on_failure:
                on_failure(spec, f"{type(error).__name__}: {error}".splitlines()[0])
            error.add_note(f"while publishing {spec.name}")
            return error
        return None

    views = {}
    try:
        calendars = {
            spec: build_report_calendar(spec, days)
            for spec, days in dates_by_report.items()
            if days
        }
        sources = with_pos_slices(sources, calendars)
        views = build_long_range_pos_views(sources, calendars)
    except Exception:
        log.exception(
            "no shared slices; each report reads the sources itself and fails on its own"
        )
    return [
        error
        for error in map_concurrently(sources.spark, try_run_report, dates_by_report)
        if error
    ]


def raise_failures(failures: Sequence[Exception]) -> None:
    """Raise the errors of failed reports as a single ``ExceptionGroup``, if there are any."""
    if failures:
        raise ExceptionGroup(
            f"{len(failures)} of the reports failed; the first: {failures[0]}", failures
        )
