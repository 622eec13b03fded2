"""Versioned storage for report revisions. Each dataset has one ``report=<name>/step=<n>`` folder per publication::

    rows/        the rows of the revisions published by the step, keyed by ``run_date`` and ``revision``
    documents/   their status, subject and HTML (the report document or a notice)
    changes/     the rows that differ from the previous revision, if any, with their ``old`` and ``new`` figures
    index/       the steps that hold the revisions of each run date; written last

A step never modifies another step's folders and is committed only once it is in the index. Publishing is therefore
atomic per report, even if interrupted, and superseded revisions remain readable.
"""

from collections.abc import Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.dates import is_in_dates
from tillbook.operators.frames import union_by_name, cast_to_schema
from tillbook.operators.literals import literal_table
from tillbook.operators.observed import write_with_metrics
from tillbook.plans.spec import ReportSpec
from tillbook.reports.mail import render_mails
from tillbook.reports.outbox import OUTCOME_SCHEMA
from tillbook.reports.rows import REPORT_ROW_SCHEMA, report_rows
from tillbook.sources.sinks import read_folders, build_overwrite_writer
from tillbook.sources.state import StateFile
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint

_ROW_SCHEMA = f"{REPORT_ROW_SCHEMA}, revision int"
_DOCUMENT_SCHEMA = f"{OUTCOME_SCHEMA}, html string, revision int"
_ROW_KEY_COLUMNS = (
    "run_date",
    "period",
    "section",
    "row_kind",
    "store",
    "store_key",
    "user_id",
)
# Reports built from the transaction log show year-over-year growth but do not publish the prior-year figures.
_UNPUBLISHED_COLUMNS = {
    "movements": ("sales_ly", "sales_usd_ly", "units_ly", "invoices_ly")
}


class Publication(NamedTuple):
    """The ``step`` that stored a revision and the refresh ``call`` it belongs to."""

    step: int
    call: int


class RevisionStore:
    """Read and write the revisions of one report. Revision ``n`` of a run date is entry ``n - 1`` of its ``history``."""

    def __init__(self, spark: SparkSession, folder: str, spec: ReportSpec):
        self.spark = spark
        self.spec = spec
        self._folder = folder
        self._index = StateFile(spark, f"{folder}/index/report={spec.name}")
        entries = {
            date.fromisoformat(day): entry for day, entry in self._index.load().items()
        }
        self.history = {
            day: [Publication(*pair) for pair in entry["history"]]
            for day, entry in entries.items()
        }
        self._rates = {day: entry["rate"] for day, entry in entries.items()}

    def as_of_call(
        self, call_number: int, run_dates: Collection[date]
    ) -> dict[date, int]:
        """Return each run date's revision number after the given call, omitting dates that had no revision."""
        counts = {
            day: sum(entry.call <= call_number for entry in self.history.get(day, ()))
            for day in run_dates
        }
        return {day: revision for day, revision in counts.items() if revision}

    def rows(self, revisions: Mapping[date, int] | Collection[date]) -> DataFrame:
        """Read the rows of the given revision of each run date, or of the latest revision if only dates are given."""
        return self._read("rows", _ROW_SCHEMA, revisions)

    def documents(self, revisions: Mapping[date, int] | Collection[date]) -> DataFrame:
        """Read the documents or notices of the given revisions, selected as in ``rows``."""
        return self._read("documents", _DOCUMENT_SCHEMA, revisions)

    def changes(self, revisions: Mapping[date, int] | Collection[date]) -> DataFrame:
        """Read the row-level differences between the given revisions and the ones they replaced."""
        empty_df = self.rows([])
        return self._read(
            "changes",
            diff_report_rows(empty_df, empty_df)
            .withColumn("revision", F.lit(0))
            .schema,
            revisions,
        )

    def with_another_rate(self, rates: DataFrame) -> set[date]:
        """Return the published run dates whose exchange rate has changed since they were last checked."""
        return {
            day
            for day, rate in rates.collect()
            if self._rates.get(day, str(rate)) != str(rate)
        }

    def publish(
        self,
        sources: Sources,
        run_dates: Collection[date],
        rates: DataFrame,
        call_number: int,
    ) -> None:
        """Compute the report for the run dates and store a revision for each date that is new or has changed rows."""
        rates = rates.where(is_in_dates("run_date", run_dates))
        computed_df = report_rows(sources, self.spec, sorted(run_dates), rates)
        publishable_df = computed_df.drop(
            *_UNPUBLISHED_COLUMNS.get(self.spec.model, ())
        )
        new_rows = checkpoint(
            cast_to_schema(publishable_df, REPORT_ROW_SCHEMA, missing_as_null=True)
        )
        published_dates = self.history.keys() & run_dates
        changes = diff_report_rows(
            self.rows(published_dates),
            new_rows.where(is_in_dates("run_date", published_dates)),
        )
        changes, metrics = write_with_metrics(
            changes, checkpoint, {"corrected": F.collect_set("run_date")}
        )

        revised_dates = (set(run_dates) - published_dates).union(metrics["corrected"])
        step = (
            max((history[-1].step for history in self.history.values()), default=0) + 1
        )
        history = self.history | {
            day: [*self.history.get(day, []), Publication(step, call_number)]
            for day in revised_dates
        }
        if revised_dates:
            revisions_df = self._numbered(
                {day: len(history[day]) for day in revised_dates}
            )
            documents = cast_to_schema(
                render_mails(new_rows, rates, self.spec).join(revisions_df, "run_date"),
                _DOCUMENT_SCHEMA,
            )
            self._write("rows", step, new_rows.join(revisions_df, "run_date"))
            self._write("documents", step, documents)
            self._write("changes", step, changes.join(revisions_df, "run_date"))
        updated_rates = self._rates | {day: str(rate) for day, rate in rates.collect()}
        if revised_dates or updated_rates != self._rates:
            self._index.save(
                {
                    str(day): {"history": history[day], "rate": updated_rates[day]}
                    for day in history
                }
            )
            self.history, self._rates = history, updated_rates

    def _read(
        self,
        dataset: str,
        schema: str | StructType,
        revisions: Mapping[date, int] | Collection[date],
    ) -> DataFrame:
        if not isinstance(revisions, Mapping):
            revisions = {day: len(self.history[day]) for day in revisions}
        steps = {
            self.history[day][revision - 1].step for day, revision in revisions.items()
        }
        root = self._path(dataset)
        stored_df = read_folders(
            self.spark, root, [f"{root}/step={step}" for step in sorted(steps)], schema
        )
        selected_df = stored_df.where(is_in_dates("run_date", revisions)).join(
            self._numbered(revisions), ["run_date", "revision"]
        )
        return selected_df.select(*stored_df.columns)

    def _write(self, dataset: str, step: int, df: DataFrame) -> None:
        build_overwrite_writer(df.sortWithinPartitions("run_date")).parquet(
            f"{self._path(dataset)}/step={step}"
        )

    def _numbered(self, revisions: Mapping[date, int]) -> DataFrame:
        return F.broadcast(
            literal_table(self.spark, revisions.items(), "run_date date, revision int")
        )

    def _path(self, dataset: str) -> str:
        return f"{self._folder}/{dataset}/report={self.spec.name}"


def diff_report_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, removed and changed report rows with their ``old`` and ``new`` figures; either may be null."""
    figures = F.struct(
        *(name for name in new.columns if name not in (*_ROW_KEY_COLUMNS, "revision"))
    ).alias("figures")
    versions = {False: old, True: new}
    combined_df = union_by_name(
        df.select(*_ROW_KEY_COLUMNS, figures, F.lit(is_new).alias("is_new"))
        for is_new, df in versions.items()
    )
    # Rows without a store code or label can have duplicate keys, so match them by sort order.
    row_number = F.row_number().over(
        Window.partitionBy(*_ROW_KEY_COLUMNS, "is_new").orderBy("figures")
    )
    paired_df = (
        combined_df.withColumn("place", row_number)
        .groupBy(*_ROW_KEY_COLUMNS, "place")
        .agg(
            F.expr("max(figures) FILTER (WHERE NOT is_new) AS old"),
            F.expr("max(figures) FILTER (WHERE is_new) AS new"),
        )
    )
    return paired_df.where("NOT old <=> new").drop("place")
