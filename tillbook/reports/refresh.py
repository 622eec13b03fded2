"""Incrementally refresh the published daily reports as late-arriving rows are loaded."""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import union_by_name, cast_to_schema
from tillbook.operators.literals import literal_table
from tillbook.plans.calendar import (
    DEFAULT_RUN_DATE,
    FIRST_RUN_DATE,
    LAST_RUN_DATE,
    PERIODS,
    run_dates,
)
from tillbook.plans.catalog import SCHEDULE
from tillbook.plans.spec import ReportSpec
from tillbook.reports.figures import get_source_tables
from tillbook.reports.revisions import RevisionStore
from tillbook.reports.rows import build_report_calendar, materialize_run_rates
from tillbook.reports.runs import raise_failures, run_reports
from tillbook.reports.staleness import (
    IncrementalLoad,
    get_sources_as_of,
    get_incremental_load,
    find_affected_days,
)
from tillbook.session import map_concurrently
from tillbook.sources.state import StateFile
from tillbook.sources.tables import Sources
from tillbook.storage import resolve_output_folder

# The evening before the default run date, when the day that run reports on is still incomplete.
DEFAULT_EARLY_CUTOFF = datetime(2025, 3, 15, 20)

_OUTCOME_SCHEMA = "report string, run_date date, status string, revision int"
_SUMMARY_SCHEMA = f"""{_OUTCOME_SCHEMA}, day_rows bigint, mtd_rows bigint, day_sales decimal(18,2), mtd_sales decimal(18,2),
    old_day_sales decimal(18,2), old_mtd_sales decimal(18,2)"""


def refresh_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first: date = FIRST_RUN_DATE,
    last: date = LAST_RUN_DATE,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Publish the nine daily reports for a range of run dates, and republish those that new loads have made stale.

    Only rows loaded up to and including ``cutoff`` are read; without a cutoff, all rows are. For each report and run
    date, the result gives the status for this call (``new``, ``corrected`` or ``kept``) and the sales before and after.
    Previously published run dates are refreshed even if they fall outside the range. The job is idempotent: repeating
    a call changes nothing and returns the same result.
    """
    refresher = ReportRefresher(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/report_revisions",
        SCHEDULE["daily"],
    )
    dates = run_dates(first, last)
    return refresher.summary(
        refresher.refresh(Sources(spark, source_dir), dates, cutoff), dates
    )


def stale_report_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first: date = FIRST_RUN_DATE,
    early_last: date = DEFAULT_RUN_DATE,
    early_cutoff: datetime = DEFAULT_EARLY_CUTOFF,
    last: date = LAST_RUN_DATE,
) -> DataFrame:
    """Publish the daily reports as of an early cutoff, refresh them with all rows, and return a change summary.

    Calls ``refresh_reports`` twice: through ``early_last`` with ``early_cutoff``, then through ``last``.
    """
    folder = resolve_output_folder(spark, output_dir)
    refresh_reports(spark, source_dir, folder, first, early_last, early_cutoff)
    return refresh_reports(spark, source_dir, folder, first, last)


class ReportRefresher:
    """Manage the revisions of a set of reports and the incremental load position of each source table.

    Positions advance only after a call has processed every report, so an interrupted call is safe to retry: it checks
    the same reports and finds nothing to correct in those it had already finished.
    """

    def __init__(self, spark: SparkSession, folder: str, specs: Collection[ReportSpec]):
        self.spark = spark
        self.revisions = {spec: RevisionStore(spark, folder, spec) for spec in specs}
        self._listings = f"{folder}/listings"
        self._progress = StateFile(spark, f"{folder}/calls")

    def refresh(
        self, sources: Sources, dates: Sequence[date], cutoff: datetime | None
    ) -> int:
        """Refresh all published reports up to the cutoff, publish any missing ``dates``, and return the call number."""
        state = self._progress.load() or {"calls": [], "positions": {}}
        calls = state["calls"]
        call_args = [str(cutoff or datetime.max), *map(str, dates[:1] + dates[-1:])]
        if calls and call_args[0] < calls[-1][0]:
            if call_args not in calls:
                raise ValueError(f"the reports have seen loads after {cutoff} already")
            return calls.index(call_args) + 1

        def load_increment(table: str) -> IncrementalLoad:
            return get_incremental_load(
                sources, table, cutoff, state["positions"].get(table), self._listings
            )

        def load_rates(spec: ReportSpec) -> DataFrame:
            return materialize_run_rates(
                sources, spec, sorted({*dates, *self.revisions[spec].history})
            )

        call_number = len(calls) + 1
        sources_as_of = get_sources_as_of(sources, cutoff)
        tables = sorted(
            {table for spec in self.revisions for table in get_source_tables(spec)}
        )
        loads = dict(zip(tables, map_concurrently(self.spark, load_increment, tables)))
        rates = dict(
            zip(
                self.revisions, map_concurrently(self.spark, load_rates, self.revisions)
            )
        )
        affected_days = find_affected_days(
            sources_as_of,
            loads,
            [spec for spec, store in self.revisions.items() if store.history],
        )

        dates_by_report = {}
        for spec, store in self.revisions.items():
            spans = build_report_calendar(spec, list(store.history)).days()
            needs_full_refresh = any(
                loads[table].sweeping for table in get_source_tables(spec)
            )
            stale_dates = {
                span.run_date
                for day, span in spans
                if needs_full_refresh or day in affected_days[spec.name]
            }
            if (
                due_dates := stale_dates
                | store.with_another_rate(rates[spec])
                | set(dates).difference(store.history)
            ):
                dates_by_report[spec] = sorted(due_dates)

        def publish(sliced_sources: Sources, spec: ReportSpec) -> None:
            self.revisions[spec].publish(
                sliced_sources, dates_by_report[spec], rates[spec], call_number
            )

        raise_failures(run_reports(sources_as_of, dates_by_report, publish))
        latest_calls = {
            history[-1].call
            for store in self.revisions.values()
            for history in store.history.values()
        }
        if call_number in latest_calls or [call_args] != calls[-1:]:
            calls = [*calls, call_args]
        new_state = {
            "calls": calls,
            "positions": {table: load.position for table, load in loads.items()},
        }
        if new_state != state:
            self._progress.save(new_state)
        return len(calls)

    def summary(self, call_number: int, dates: Sequence[date]) -> DataFrame:
        """Summarize a call's outcome per report and run date, with figures aggregated from the stored revisions."""
        outcomes, row_dfs = [], []
        for spec, store in self.revisions.items():
            current, previous = store.as_of_call(call_number, dates), store.as_of_call(
                call_number - 1, dates
            )
            for day, revision in current.items():
                status = (
                    "new"
                    if day not in previous
                    else "kept" if previous[day] == revision else "corrected"
                )
                outcomes.append((spec.name, day, status, revision))
            row_dfs += [
                store.rows(snapshot)
                .where("row_kind = 'store'")
                .selectExpr(
                    f"'{spec.name}' AS report",
                    "run_date",
                    "period",
                    "sales",
                    f"{snapshot is current} AS is_current",
                )
                for snapshot in (current, previous)
            ]
        agg_exprs = {}
        for period in PERIODS:
            current_filter = f"period = '{period}' AND is_current"
            old_filter = f"period = '{period}' AND NOT is_current"
            agg_exprs[f"{period}_rows"] = f"count_if({current_filter})"
            agg_exprs[f"{period}_sales"] = f"sum(if({current_filter}, sales, 0))"
            agg_exprs[f"old_{period}_sales"] = (
                f"if(max(status) = 'new', NULL, sum(if({old_filter}, sales, 0)))"
            )
        agg_exprs |= {"status": "max(status)", "revision": "max(revision)"}
        combined_df = union_by_name(row_dfs).unionByName(
            literal_table(self.spark, outcomes, _OUTCOME_SCHEMA),
            allowMissingColumns=True,
        )
        summary_df = combined_df.groupBy("report", "run_date").agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
        )
        return cast_to_schema(summary_df, _SUMMARY_SCHEMA)
