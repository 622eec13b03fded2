"""Reconcile the legacy emails with the current reports, for users who compare the two."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.reported_tills import with_pos_slices
from tillbook.operators.frames import union_by_name, cast_to_schema
from tillbook.plans.calendar import (
    DEFAULT_MONDAY,
    DEFAULT_MONTH_START,
    DEFAULT_RUN_DATE,
    as_date,
)
from tillbook.plans.catalog import due_reports
from tillbook.plans.spec import ReportSpec
from tillbook.reports.legacy_faults import (
    TRUNCATED_TOTAL_REPORTS,
    iter_fault_steps,
    with_legacy_bounds,
    with_truncated_total,
)
from tillbook.reports.rows import (
    REPORT_ROW_SCHEMA,
    finalize_rows,
    build_report_calendar,
    get_run_rates,
)
from tillbook.session import map_concurrently
from tillbook.sources.rates import get_table_rates
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint

CAUSES = (
    "late_rows",
    "date_bounds",
    "repeated_lookup",
    "join_duplication",
    "closed_store_moved",
    "misread_total",
    "mail_not_sent",
)

_ROW_KEYS = (
    "run_date",
    "period",
    "section",
    "row_kind",
    "store",
    "store_key",
    "user_id",
)
_DISPLAYED_COLUMNS = {
    "ticket": ("sales", "sales_usd", "units", "invoices", "ticket", "ticket_usd"),
    "year_over_year": (
        *("sales", "sales_ly", "sales_usd", "sales_usd_ly", "sales_growth"),
        *("units", "units_ly", "units_growth"),
    ),
}


def legacy_figures_comparison(
    spark: SparkSession,
    source_dir: str,
    run_dates: Sequence[date] = (DEFAULT_RUN_DATE, DEFAULT_MONDAY, DEFAULT_MONTH_START),
) -> DataFrame:
    """Reproduce the figures in the legacy emails and break down their differences from the current ones.

    Each report is compared on the first of ``run_dates`` on which it is due, with one row per figure.
    ``mailed`` equals ``rebuilt`` plus the deltas of seven causes, applied cumulatively in this order:

    - ``late_rows``: late-arriving rows, loaded after the email was sent.
    - ``date_bounds``: periods that extended past the reported day, or excluded its last second.
    - ``repeated_lookup``: a code with duplicate lookup rows was counted once per row.
    - ``join_duplication``: fan-out from joining subtotals, years or postings on an incomplete key.
    - ``closed_store_moved``: a closed store's prior-year sales were attributed to the channel.
    - ``misread_total``: a total parsed its rows' formatted amounts, truncating those in the millions.
    - ``mail_not_sent``: a report using the exchange rate table was not sent while that table had no rate yet.

    A figure missing from one side is null on that side. Both sides use the current rounding rules, so a
    mailed figure that was an exact rounding tie may differ in its last digit.
    """
    run_date_by_spec = {
        due.spec: due.run_date
        for day in reversed(run_dates)
        for due in due_reports([as_date(day)])
    }
    calendars = {
        spec_variant: build_report_calendar(spec_variant, [day])
        for spec, day in run_date_by_spec.items()
        for spec_variant in (spec, with_legacy_bounds(spec))
    }
    sources = with_pos_slices(Sources(spark, source_dir), calendars, load_times=True)
    return union_by_name(
        map_concurrently(
            spark,
            lambda run: checkpoint(reconcile_with_legacy(sources, *run)),
            run_date_by_spec.items(),
        )
    )


def reconcile_with_legacy(
    sources: Sources, spec: ReportSpec, run_date: date
) -> DataFrame:
    """Compute ``legacy_figures_comparison`` for a single report."""
    figures_by_step = {
        step: checkpoint(rows).withColumn("step", F.lit(step))
        for step, rows in iter_fault_steps(sources, spec, run_date)
    }
    steps = list(figures_by_step)
    runs = get_run_rates(sources, spec, [run_date]).withColumn(
        "step", F.explode(F.lit(steps))
    )
    rows = finalize_rows(union_by_name(figures_by_step.values()), runs, spec)
    if spec.name in TRUNCATED_TOTAL_REPORTS:
        truncated_rows = with_truncated_total(
            rows.where(F.col("step") == steps[-1]), spec
        )
        steps.append("misread_total")
        rows = rows.unionByName(truncated_rows.withColumn("step", F.lit(steps[-1])))
    if (
        spec.rate.source == "table"
        and get_table_rates(sources).where(F.col("rate_date") <= run_date).isEmpty()
    ):
        # This step has no rows, so every mailed figure is null.
        steps.append("mail_not_sent")

    step_values = (
        cast_to_schema(rows, f"step string, {REPORT_ROW_SCHEMA}", missing_as_null=True)
        .unpivot(
            [*_ROW_KEYS, "step"],
            list(_DISPLAYED_COLUMNS[spec.layout]),
            "measure",
            "value",
        )
        .groupBy(*_ROW_KEYS, "measure")
        .agg(
            *(
                F.expr(f"sum(value) FILTER (WHERE step = '{step}') AS {step}")
                for step in steps
            )
        )
    )
    delta_exprs = dict.fromkeys(CAUSES, "0")
    delta_exprs |= {
        step: f"zeroifnull({step}) - zeroifnull({prev_step})"
        for prev_step, step in zip(steps, steps[1:])
    }
    amount_exprs = {"rebuilt": "rebuilt", **delta_exprs, "mailed": steps[-1]}
    return step_values.selectExpr(
        f"'{spec.name}' AS report",
        *_ROW_KEYS,
        "measure",
        *(
            f"CAST({expr} AS DECIMAL(20, 4)) AS {name}"
            for name, expr in amount_exprs.items()
        ),
    )
