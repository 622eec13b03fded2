"""Find the business days of each report that are affected by data loaded since a previous cutoff.

Only new files, and files that contained rows past the previous cutoff, are scanned for new rows. Changes are then
propagated through the reports' joins in both directions: a new line can take its date from an existing order, and a
new order or document can make existing lines or entries reportable.
"""

from collections.abc import Collection, Mapping
from datetime import date, datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.facts.flat import normalize_invoice_lines, get_sale_movements
from tillbook.facts.journal import get_journal_revenue_lines
from tillbook.facts.ledger import get_revenue_lines
from tillbook.facts.orders import confirmed_order_lines, invoiced_order_lines
from tillbook.facts.pos import get_pos_lines, get_pos_orders, prefilter_orders_by_lines
from tillbook.functions.dates import business_date
from tillbook.operators.frames import union_by_name
from tillbook.operators.key_ranges import key_range_filter
from tillbook.plans.spec import TILL_MODELS, ReportSpec
from tillbook.rules import MANUAL_JOURNAL
from tillbook.session import map_concurrently
from tillbook.sources.arrivals import detect_new_files
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint

# A new row in one of these tables can rename or reassign a store on any day.
_STORE_LOOKUP_TABLES = ("res_users", "business_units")


class IncrementalLoad(NamedTuple):
    """The incremental changes to one table.

    ``rows`` holds the rows that became visible since the previous cutoff. If ``sweeping`` is set, the affected days
    cannot be derived from them. ``position`` is the state the next call resumes from.
    """

    rows: DataFrame
    has_files: bool
    sweeping: bool
    position: dict


def get_sources_as_of(sources: Sources, cutoff: datetime | None) -> Sources:
    """Return a view of the sources as of the cutoff. Tables without ``loaded_at`` are not filtered."""
    return sources.view(lambda table, df: df.where(_is_visible(table, cutoff)))


def get_incremental_load(
    sources: Sources,
    table: str,
    cutoff: datetime | None,
    position: dict | None,
    listings_dir: str,
) -> IncrementalLoad:
    """Return the changes between ``position`` and the cutoff. File listings are stored under ``listings_dir``."""
    position = position or {"listing": 0, "cutoff": None, "unfinished": []}
    new_files, has_missing_files, listing_version = detect_new_files(
        position["listing"], sources, table, listings_dir
    )
    pending_files = [] if has_missing_files else position["unfinished"]
    deferred_df = sources.in_files(table, pending_files).where(
        ~_is_visible(table, position["cutoff"])
    )
    new_df = (
        sources.in_files(table, new_files)
        .union(deferred_df)
        .where(_is_visible(table, cutoff))
    )

    scanned_files = sorted([*new_files, *pending_files])
    after_cutoff_df = sources.in_files(table, scanned_files).where(
        ~_is_visible(table, cutoff)
    )
    pending_names = (
        {
            unquote(name)
            for (name,) in after_cutoff_df.select("_metadata.file_name")
            .distinct()
            .collect()
        }
        if scanned_files
        else ()
    )
    next_pending_files = [
        file for file in scanned_files if file.rpartition("/")[2] in pending_names
    ]
    next_position = {
        "listing": listing_version,
        "cutoff": cutoff and str(cutoff),
        "unfinished": next_pending_files,
    }
    return IncrementalLoad(
        new_df,
        bool(scanned_files),
        has_missing_files or (table in _STORE_LOOKUP_TABLES and bool(new_files)),
        next_position,
    )


def find_affected_days(
    sources: Sources,
    loads: Mapping[str, IncrementalLoad],
    specs: Collection[ReportSpec],
) -> dict[str, set[date]]:
    """Map each report name to the business days whose results the loads may have changed."""
    days_by_report = {spec.name: set() for spec in specs}
    if not any(load.has_files for load in loads.values()):
        return days_by_report

    def collect_affected_days(group: list[ReportSpec]) -> list:
        affected_df = (
            _find_affected_till_days(sources, loads, group)
            if group is till_specs
            else _find_affected_non_till_days(sources, loads, *group)
        )
        return affected_df.dropna().distinct().collect()

    till_specs = [spec for spec in specs if spec.model in TILL_MODELS]
    other_groups = [
        [spec]
        for spec in specs
        if spec.model not in TILL_MODELS or spec.model == "tills_and_orders"
    ]
    for affected_rows in map_concurrently(
        sources.spark,
        collect_affected_days,
        [till_specs, *other_groups] if till_specs else other_groups,
    ):
        for report, day in affected_rows:
            days_by_report[report].add(day)
    return days_by_report


def _find_affected_till_days(
    sources: Sources,
    loads: Mapping[str, IncrementalLoad],
    specs: Collection[ReportSpec],
) -> DataFrame:
    """Return the business days of POS lines that are new or reference a new product, order or session."""

    def in_new_id_ranges(column: str, table: str) -> Column:
        return (
            key_range_filter(column, loads[table].rows.select("id"))
            if table in loads
            else F.lit(False)
        )

    def get_order_days(lines_df: DataFrame) -> DataFrame:
        cutoff_hours = sorted({spec.cutoff_hour for spec in specs})
        day_columns = (
            business_date("line_ts", hour).alias(f"day_from_{hour}")
            for hour in cutoff_hours
        )
        return lines_df.select("order_id", "country", *day_columns).distinct()

    new_session_orders_df = sources["pos_order"].where(
        in_new_id_ranges("session_id", "pos_session")
    )
    new_orders_df = union_by_name(
        df.selectExpr("id AS order_id")
        for df in (loads["pos_order"].rows, new_session_orders_df)
    )
    lines_df = get_pos_lines(sources)
    new_lines_df = get_pos_lines(
        _restrict_to_new_rows(sources, loads, "pos_order_line")
    )
    new_lines_df = new_lines_df.union(
        lines_df.where(in_new_id_ranges("product_id", "product_product"))
    )
    new_order_days_df = get_order_days(
        lines_df.where(key_range_filter("order_id", new_orders_df))
    ).join(new_orders_df, "order_id", "left_semi")
    affected_df = checkpoint(get_order_days(new_lines_df).union(new_order_days_df))

    def build_report_day_struct(spec: ReportSpec) -> Column:
        is_included = F.col("country") == spec.country
        if spec.tills.states and spec.model != "mapped_users":
            is_included &= F.col("state").isin(*spec.tills.states)
        uses_line_time = spec.tills.clock == "line"
        day = (
            F.col(f"day_from_{spec.cutoff_hour}")
            if uses_line_time
            else business_date("order_ts", spec.cutoff_hour)
        )
        return F.struct(
            F.lit(spec.name).alias("report"),
            F.when(is_included, day).alias("business_date"),
        )

    receipts_df = affected_df.join(
        get_pos_orders(prefilter_orders_by_lines(affected_df, sources)),
        "order_id",
        "left",
    )
    return receipts_df.select(F.inline(F.array(*map(build_report_day_struct, specs))))


def _find_affected_non_till_days(
    sources: Sources, loads: Mapping[str, IncrementalLoad], spec: ReportSpec
) -> DataFrame:
    """Return the business days of the sales lines derived from new rows in the report's non-POS tables."""
    new_sources = _restrict_to_new_rows(sources, loads, *loads)
    if spec.model == "tills_and_orders":
        read_lines = (
            confirmed_order_lines
            if spec.orders.basis == "confirmed_orders"
            else invoiced_order_lines
        )
        lines_df = read_lines(new_sources)
        if "product_product" in loads:
            lines_df = lines_df.union(
                read_lines(sources).where(
                    key_range_filter(
                        "product_id", new_sources["product_product"].select("id")
                    )
                )
            )
        lines_df = lines_df.withColumn(
            "business_date", business_date("event_ts", spec.cutoff_hour)
        )
    elif spec.model == "flat_invoices":
        lines_df = normalize_invoice_lines(new_sources["flat_invoice"])
    elif spec.model == "movements":
        lines_df = get_sale_movements(new_sources)
    elif spec.model == "ledger_documents":
        lines_df = get_revenue_lines(
            new_sources["ledger_document"],
            new_sources["journal_entry"],
            {spec.country: spec.ledger},
        )
    else:
        entry_keys_df = new_sources["journal_entry"].select("created_by")
        document_keys_df = new_sources["ledger_document"].select("doc_entry")
        new_entries_view = _restrict_to_new_rows(
            sources, loads, "journal_entry"
        ).narrowed("ledger_document", "doc_entry", entry_keys_df)
        new_documents_view = _restrict_to_new_rows(
            sources, loads, "ledger_document"
        ).narrowed("journal_entry", "created_by", document_keys_df)
        new_documents_view = new_documents_view.where(
            "journal_entry", F.col("trans_type") != MANUAL_JOURNAL
        )
        views = (
            view.where("journal_entry", F.col("country") == spec.country)
            for view in (new_entries_view, new_documents_view)
        )
        lines_df = union_by_name(
            get_journal_revenue_lines(
                view.sliced("journal_entry"), spec.country, spec.ledger
            )
            for view in views
        )
    return lines_df.select(F.lit(spec.name).alias("report"), "business_date")


def _restrict_to_new_rows(
    sources: Sources, loads: Mapping[str, IncrementalLoad], *tables: str
) -> Sources:
    """Return a view with only the new rows of ``tables``. Their row index is constant, so they are not salted by it."""
    stub_metadata = F.expr("struct(0L AS row_index) AS _metadata")
    return sources.view(
        lambda table, df: (
            loads[table].rows.select("*", stub_metadata) if table in tables else df
        )
    )


def _is_visible(table: str, cutoff: datetime | str | None) -> Column:
    if cutoff is None or "loaded_at" not in SCHEMAS[table].names:
        return F.lit(True)
    return F.expr(f"loaded_at <= TIMESTAMP_NTZ '{cutoff}'")
