"""Audit that every scheduled email was delivered and that its figures are still current.

Deliveries are never repeated, so a run that was skipped, failed or started before its data was loaded is not
corrected automatically. This audit detects those cases for all four cadences.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import first_match
from tillbook.operators.frames import union_by_name, cast_to_schema
from tillbook.plans.calendar import DEFAULT_RUN_DATE, as_date
from tillbook.plans.catalog import DueReport, due_reports
from tillbook.plans.spec import ReportSpec
from tillbook.reports.deliveries import (
    KEY,
    Deliveries,
    group_by_report,
    render_deliveries,
    distinct_run_dates,
)
from tillbook.reports.mail import FAILED
from tillbook.reports.rows import report_rows, materialize_run_rates
from tillbook.reports.runs import raise_failures, run_reports
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint, resolve_output_folder

AUDIT_SCHEMA = """run_date date, cadence string, country string, report string, finding string, sent_status string,
    status string, sent_mtd_sales decimal(18,2), mtd_sales decimal(18,2), mtd_change decimal(18,2)"""


def audit_deliveries(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = (DEFAULT_RUN_DATE,),
) -> DataFrame:
    """Reconcile the scheduled deliveries in the output folder against emails recomputed from current data.

    Returns one row per scheduled run date, cadence and country, with the sent and current status and month-to-date
    sales. ``finding`` is the first that applies of: ``missing`` (no delivery record), ``failed``, ``unwritten``
    (a record but no file), ``outdated`` (the recomputed HTML differs) and ``current``. Rerunning ``scheduled_run``
    fixes the first three.

    Each report is computed once for all dates and cadences. Nothing is written to the output folder.
    """
    if not run_dates:
        raise ValueError("at least one run date is needed")
    due = due_reports(sorted({as_date(day) for day in run_dates}))
    deliveries = Deliveries(spark, resolve_output_folder(spark, output_dir))
    sent_df = deliveries.records(due).selectExpr(
        *KEY,
        "status AS sent_status",
        "mtd_sales AS sent_mtd_sales",
        "sha2(html, 256) AS sent_digest"
    )
    unwritten_df = deliveries.table(deliveries.without_file(due)).select(
        *KEY, F.lit(True).alias("unwritten")
    )
    comparison_df = (
        _recompute_deliveries(Sources(spark, source_dir), due)
        .join(sent_df, [*KEY], "left")
        .join(unwritten_df, [*KEY], "left")
    )
    finding_conditions = {
        "missing": F.isnull("sent_status"),
        "failed": F.col("sent_status") == FAILED,
        "unwritten": F.col("unwritten"),
        "outdated": F.expr("digest <> sent_digest"),
    }
    audit_columns = {
        "finding": first_match(finding_conditions, otherwise="current"),
        "mtd_change": F.expr("mtd_sales - sent_mtd_sales"),
    }
    return cast_to_schema(comparison_df.withColumns(audit_columns), AUDIT_SCHEMA)


def _recompute_deliveries(sources: Sources, due: Collection[DueReport]) -> DataFrame:
    """Recompute each delivery's status, sales and HTML hash (``digest``) from current data."""
    due_by_spec = group_by_report(due)
    emails_by_spec = {}
    dates_by_spec = {
        spec: distinct_run_dates(deliveries) for spec, deliveries in due_by_spec.items()
    }

    def render_report(filtered_sources: Sources, spec: ReportSpec) -> None:
        rates = materialize_run_rates(filtered_sources, spec, dates_by_spec[spec])
        rows = checkpoint(
            report_rows(filtered_sources, spec, dates_by_spec[spec], rates)
        )
        emails = render_deliveries(
            due_by_spec[spec],
            rows,
            {day: rate is not None for day, rate in rates.collect()},
        )
        emails_by_spec[spec] = emails.selectExpr(
            *KEY, "report", "status", "mtd_sales", "sha2(html, 256) AS digest"
        )

    raise_failures(run_reports(sources, dates_by_spec, render_report))
    return union_by_name(emails_by_spec[spec] for spec in due_by_spec)
