"""Job entry points for the fourteen store reports.

Each job publishes one run date to the outbox under ``output_dir`` and returns the written rows, projected
to that report's schema. Per-report configuration is declared in ``tillbook.plans.catalog``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import cast_to_schema
from tillbook.plans import catalog
from tillbook.plans.calendar import (
    DEFAULT_MONDAY,
    DEFAULT_MONTH_START,
    DEFAULT_RUN_DATE,
    as_date,
)
from tillbook.plans.spec import ReportSpec
from tillbook.reports.outbox import Outbox
from tillbook.sources.tables import Sources

_ROW_SCHEMA = "period string, row_kind string, store string, row_no int"
_TICKET_SCHEMA = """sales decimal(18,2), sales_usd decimal(18,2), units bigint, invoices bigint,
    ticket bigint, ticket_usd bigint"""
_GROWTH_SCHEMA = "sales_growth decimal(18,2), units_growth decimal(18,2)"


def report_sv(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish El Salvador's sales, units, invoices and average ticket per store, regardless of receipt state."""
    rows = _publish(spark, source_dir, output_dir, catalog.SV, run_date)
    return cast_to_schema(
        rows,
        f"{_ROW_SCHEMA}, sales decimal(18,2), units decimal(18,2), invoices bigint, ticket bigint",
    )


def report_mx(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish Mexico's daily ticket report: categorised lines, merchandise units and USD at the feed rate."""
    return _select_store_columns(
        _publish(spark, source_dir, output_dir, catalog.MX, run_date)
    )


def report_mx_all_units(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish Mexico's Friday, Sunday and monthly ticket report, which includes all lines and units."""
    return _select_store_columns(
        _publish(spark, source_dir, output_dir, catalog.MX_ALL_UNITS, run_date)
    )


def report_hn(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish Honduras's invoiced sales and merchandise units per branch and user, excluding the channel."""
    return _select_branch_columns(
        _publish(spark, source_dir, output_dir, catalog.HN, run_date)
    )


def report_hn_all_units(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_MONDAY,
) -> DataFrame:
    """Publish Honduras's Monday report per branch and user, including all units and the channel."""
    return _select_branch_columns(
        _publish(spark, source_dir, output_dir, catalog.HN_ALL_UNITS, run_date)
    )


def report_bo(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish Bolivia's invoiced sales per store, summing absolute per-user subtotals, at a fixed exchange rate."""
    return _select_store_columns(
        _publish(spark, source_dir, output_dir, catalog.BO, run_date)
    )


def report_bo_mapped(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_MONTH_START,
) -> DataFrame:
    """Publish Bolivia's month-end report, using a user-to-store mapping and USD at the feed rate."""
    return _select_store_columns(
        _publish(spark, source_dir, output_dir, catalog.BO_MAPPED, run_date)
    )


def report_pe(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish Peru's ticket report per store code and label, with year-over-year sales, unit and invoice growth."""
    rows = _publish(spark, source_dir, output_dir, catalog.PE, run_date).selectExpr(
        "*",
        "store_key AS store_name",
        "if(row_kind = 'store', store, NULL) AS store_departament",
    )
    return cast_to_schema(
        rows,
        f"""period string, row_kind string, row_no int, store_name string, store_departament string,
        sales decimal(18,2), sales_ly decimal(18,2), sales_usd decimal(18,2), units bigint, units_ly bigint,
        invoices bigint, invoices_ly bigint, ticket bigint, ticket_usd bigint,
        {_GROWTH_SCHEMA}, invoices_growth decimal(18,2)""",
    )


def report_ve(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish Venezuela's year-over-year report for currently active branches, with the uplifted per-line ticket."""
    return cast_to_schema(
        _publish(spark, source_dir, output_dir, catalog.VE, run_date),
        f"""{_ROW_SCHEMA}, sales decimal(18,2), sales_usd decimal(18,2), units bigint, invoices bigint,
        ticket decimal(18,2), ticket_usd decimal(18,2), {_GROWTH_SCHEMA}, invoices_growth decimal(18,2)""",
    )


def report_cr(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish Costa Rica's year-over-year sales per store: invoices minus credit notes plus manual journals."""
    return _publish_year_over_year(spark, source_dir, output_dir, catalog.CR, run_date)


def report_pa(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish Panama's year-over-year revenue per store from journal postings, net of header discounts."""
    return _publish_year_over_year(spark, source_dir, output_dir, catalog.PA, run_date)


def report_gt(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish Guatemala's year-over-year POS sales and confirmed sales orders per store, ranked by sales."""
    return _publish_year_over_year(spark, source_dir, output_dir, catalog.GT, run_date)


def report_gt_invoiced_lines(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish Guatemala's Friday and Sunday report, which selects order lines by line-level date, user and status."""
    return _publish_year_over_year(
        spark, source_dir, output_dir, catalog.GT_INVOICED_LINES, run_date
    )


def report_gt_all_units(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_MONTH_START,
) -> DataFrame:
    """Publish Guatemala's month-end report of POS sales and invoiced order lines, including all units."""
    return _publish_year_over_year(
        spark, source_dir, output_dir, catalog.GT_ALL_UNITS, run_date
    )


def _publish(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    spec: ReportSpec,
    run_date: date,
) -> DataFrame:
    return Outbox(spark, output_dir).publish(
        Sources(spark, source_dir), spec, [as_date(run_date)]
    )


def _select_store_columns(rows: DataFrame) -> DataFrame:
    return cast_to_schema(rows, f"{_ROW_SCHEMA}, {_TICKET_SCHEMA}")


def _select_branch_columns(rows: DataFrame) -> DataFrame:
    return cast_to_schema(
        rows.withColumnRenamed("store_key", "branch"),
        f"""period string, row_kind string, branch string, user_id bigint, store string, row_no int,
        {_TICKET_SCHEMA}""",
    )


def _publish_year_over_year(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    spec: ReportSpec,
    run_date: date,
) -> DataFrame:
    """Publish the report and return only its store rows; section and grand totals are in the outbox."""
    rows = _publish(spark, source_dir, output_dir, spec, run_date).where(
        "row_kind = 'store'"
    )
    units_type = f"decimal(18,{spec.unit_places})"
    usd_fields = (
        ""
        if spec.currency == "USD"
        else "sales_usd decimal(18,2), sales_usd_ly decimal(18,2),"
    )
    return cast_to_schema(
        rows,
        f"""period string, store string, section string, row_no int, sales decimal(18,2),
        sales_ly decimal(18,2), units {units_type}, units_ly {units_type}, {usd_fields} {_GROWTH_SCHEMA}""",
    )
