"""Compute the unrounded figures of a report for each source model.

Every builder returns one row per ``run_date``, ``period`` and store with ``sales`` and ``units``. Depending
on the model, it also returns ``invoices``, the prior-year ``_ly`` columns, and the key columns listed in
``ROW_KEYS``. Lines are always pre-aggregated by source key (user, centre, location) before that key is
mapped to a store, so lookup joins process only a few rows and the channel never becomes a hot key.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.facts.flat import normalize_invoice_lines, get_sale_movements
from tillbook.facts.journal import get_journal_revenue_lines
from tillbook.facts.ledger import get_revenue_lines, with_centre_store
from tillbook.facts.orders import get_reported_order_lines
from tillbook.facts.pos import get_user_branches, users
from tillbook.facts.reported_tills import get_reported_pos_lines
from tillbook.functions.classify import section_of, seller_store
from tillbook.functions.columns import map_lookup
from tillbook.functions.measures import uplifted_line_ticket
from tillbook.functions.text import title_case
from tillbook.operators.frames import sum_by
from tillbook.operators.periods import (
    RUN_PERIOD_KEYS,
    filter_to_calendar,
    period_totals,
    side_by_side,
)
from tillbook.plans.calendar import Calendar
from tillbook.plans.spec import TILL_MODELS, ProductRule, ReportSpec
from tillbook.rules import CHANNEL, LOOKUP_CODE_COLUMNS
from tillbook.session import run_jobs_concurrently
from tillbook.sources.dated import DayBoundary
from tillbook.sources.lookups import get_unique_store_names
from tillbook.sources.tables import Sources

_AMOUNT_COLUMNS = ("sales", "units")
_AMOUNT_AND_INVOICE_COLUMNS = (*_AMOUNT_COLUMNS, "invoices")

# Key and sort columns for the models in which ``store`` alone is not unique.
ROW_KEYS = {
    "till_branches": ("store", "store_key", "user_id"),
    "flat_invoices": ("store_key", "store", "own_side"),
}
_TILL_TABLES = ("pos_order_line", "pos_order")
_LEDGER_TABLES = ("ledger_document", "journal_entry", "business_units")
_TABLES_BY_MODEL = {
    "till_stores": (*_TILL_TABLES, "pos_session"),
    "till_branches": (*_TILL_TABLES, "res_users"),
    "till_users": (*_TILL_TABLES, "pos_session", "res_users"),
    "mapped_users": (*_TILL_TABLES, "res_users"),
    "tills_and_orders": (*_TILL_TABLES, "sale_order_line", "res_users"),
    "flat_invoices": ("flat_invoice",),
    "movements": ("branch_movement", "business_units"),
    "ledger_documents": _LEDGER_TABLES,
    "journal_postings": _LEDGER_TABLES,
}


def store_figures(sources: Sources, spec: ReportSpec, calendar: Calendar) -> DataFrame:
    """Compute the report's figures for every run in the calendar, with a ``section`` column."""
    # Opening a table triggers its own Spark job, so run these concurrently to avoid blocking the slices.
    figures, *_ = run_jobs_concurrently(
        sources.spark,
        lambda: _BUILDERS[spec.model](sources, spec, calendar),
        *(partial(sources.__getitem__, table) for table in get_source_tables(spec)),
    )
    return split_sections(figures, spec)


def get_source_tables(spec: ReportSpec) -> tuple[str, ...]:
    """Return the names of the source tables that a report's figures depend on."""
    rules = {"tills_and_orders": (spec.tills, spec.orders)}.get(
        spec.model, (spec.tills,)
    )
    has_product_rule = spec.model in TILL_MODELS and any(
        rule.products != ProductRule() for rule in rules
    )
    return (
        (*_TABLES_BY_MODEL[spec.model], "product_product")
        if has_product_rule
        else _TABLES_BY_MODEL[spec.model]
    )


def split_sections(figures: DataFrame, spec: ReportSpec) -> DataFrame:
    """Add the ``section`` column, and filter out channel rows if the report excludes them."""
    # Classify a branch by its raw name, not the title-cased display name.
    label_column = "store_key" if spec.model == "till_branches" else "store"
    figures = figures.withColumn("section", section_of(label_column))
    return figures if spec.keep_channel else figures.where("section = 'stores'")


def _build_till_stores(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> DataFrame:
    """Aggregate by till name. Units are rounded per receipt."""
    lines = get_reported_pos_lines(sources, spec, calendar, by_store=True)
    totals = period_totals(
        lines, calendar, ["store"], invoices=True, document_unit_places=2
    )
    return (
        _aggregate_report_rows(totals, spec, ["store"], _AMOUNT_AND_INVOICE_COLUMNS)
        if spec.growth
        else totals
    )


def _build_till_branches(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> DataFrame:
    """Aggregate by branch and user. A user's sales are counted in full for each of their branch listings."""
    lines = get_reported_pos_lines(sources, spec, calendar)
    totals = (
        period_totals(lines, calendar, ["user_id"], invoices=True)
        .join(
            get_user_branches(sources).withColumnRenamed("branch", "store_key"),
            "user_id",
        )
        .withColumns({name: F.expr(f"{name} * listings") for name in _AMOUNT_COLUMNS})
    )
    if spec.growth:
        totals = _aggregate_report_rows(
            totals, spec, ["store_key", "user_id"], _AMOUNT_AND_INVOICE_COLUMNS
        )
    return totals.withColumn("store", title_case("store_key"))


def _build_till_users(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> DataFrame:
    """Sum the absolute subtotals of known users by uppercased till name."""
    subtotals = user_till_subtotals(sources, spec, calendar)
    return _aggregate_report_rows(
        subtotals, spec, [F.upper("store").alias("store")], _AMOUNT_AND_INVOICE_COLUMNS
    )


def user_till_subtotals(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> DataFrame:
    """Return absolute subtotals by date range, known user and raw till name."""
    lines = get_reported_pos_lines(sources, spec, calendar, by_store=True)
    subtotals = period_totals(lines, calendar, ["user_id", "store"], invoices=True)
    return _to_absolute_subtotals(
        subtotals.join(users(sources), "user_id", "left_semi")
    )


def _build_mapped_users(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> DataFrame:
    """Sum the absolute subtotals of users by their mapped store.

    A known user with any line is considered active. Active users who are unmapped or have no qualifying
    lines are grouped into a row with a null store.
    """
    masked_measures = {
        name: F.expr(f"if(counts, {name}, 0)")
        for name in (*_AMOUNT_COLUMNS, "line_count")
    }
    lines = get_reported_pos_lines(sources, spec, calendar, how="left").withColumns(
        masked_measures
    )
    store_by_user = {user: entry.store for entry in spec.stores for user in entry.users}
    subtotals = (
        period_totals(lines, calendar, ["user_id"], invoices=True)
        .join(users(sources), "user_id", "left_semi")
        .withColumn(
            "store",
            F.when(F.col("line_count") > 0, map_lookup("user_id", store_by_user)),
        )
    )
    return _aggregate_report_rows(
        _to_absolute_subtotals(subtotals), spec, ["store"], _AMOUNT_AND_INVOICE_COLUMNS
    )


def _to_absolute_subtotals(subtotals: DataFrame) -> DataFrame:
    return subtotals.withColumns(
        {"sales": F.abs("sales"), "units": F.abs(F.round("units"))}
    )


def _build_tills_and_orders(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> DataFrame:
    """Aggregate till sales and sales orders together by uppercased user label."""
    return _aggregate_report_rows(
        seller_subtotals(sources, spec, calendar), spec, ["store"], _AMOUNT_COLUMNS
    )


def seller_subtotals(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> DataFrame:
    """Return separate till and sales order subtotals by date range and user, each with its ``store``."""

    def aggregate_by_user(
        lines: DataFrame, label_column: str, store: Column
    ) -> DataFrame:
        if spec.channel_aliases:
            store = F.when(
                F.col(label_column).isin(*spec.channel_aliases), CHANNEL
            ).otherwise(store)
        subtotals = period_totals(lines, calendar, ["user_id"]).join(
            users(sources), "user_id", "left"
        )
        return subtotals.withColumns({"store": store, "sales": F.round("sales", 2)})

    by_till_label = ("till_label", seller_store("till_label"))
    by_order_label = ("order_label", F.upper("order_label"))
    order_label_args = (
        by_order_label if spec.orders.basis == "confirmed_orders" else by_till_label
    )
    tills, orders = run_jobs_concurrently(
        sources.spark,
        lambda: aggregate_by_user(
            get_reported_pos_lines(sources, spec, calendar), *by_till_label
        ),
        lambda: aggregate_by_user(
            get_reported_order_lines(sources, spec, calendar), *order_label_args
        ),
    )
    return tills.withColumn("is_order", F.lit(False)).unionByName(
        orders.withColumn("is_order", F.lit(True))
    )


def _build_flat_invoices(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> DataFrame:
    """Aggregate by store code and label. If either is null, current and prior year stay in separate rows."""
    sources = sources.during("flat_invoice", DayBoundary("document_date"), calendar)
    lines = filter_to_calendar(
        normalize_invoice_lines(sources["flat_invoice"]), calendar
    )
    totals = period_totals(lines, calendar, ["store_key", "store"], invoices=True)
    null_key_side = F.expr(
        "if(store_key IS NULL OR store IS NULL, side, NULL) AS own_side"
    )
    return _aggregate_report_rows(
        totals, spec, ["store_key", "store", null_key_side], _AMOUNT_AND_INVOICE_COLUMNS
    )


def _build_movements(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> DataFrame:
    """Aggregate listed locations with current sales by branch name; closed ones are excluded from both years."""
    store_lookup = get_unique_store_names(
        sources, spec.country, LOOKUP_CODE_COLUMNS["VE"]
    )
    return active_branches(sources, spec, calendar, store_lookup)


def active_branches(
    sources: Sources, spec: ReportSpec, calendar: Calendar, store_lookup: DataFrame
) -> DataFrame:
    """Sum active locations by their store in ``store_lookup``, rounding ``shown_units`` and ``ticket`` first."""
    lines = filter_to_calendar(
        get_sale_movements(
            sources.during("branch_movement", DayBoundary("f_fecha"), calendar)
        ),
        calendar,
    )
    totals = period_totals(lines, calendar, ["store_key"], invoices=True)
    locations = (
        side_by_side(
            totals,
            [*RUN_PERIOD_KEYS, F.expr("store_key AS code")],
            [*_AMOUNT_AND_INVOICE_COLUMNS, "line_count"],
        )
        .where("line_count > 0")
        .withColumns(
            {
                "shown_units": F.round("units"),
                "ticket": uplifted_line_ticket(
                    "sales", "line_count", spec.ticket.uplift
                ),
                "locations": F.lit(1),
            }
        )
    )
    yoy_columns = [
        *_AMOUNT_AND_INVOICE_COLUMNS,
        *(f"{name}_ly" for name in _AMOUNT_AND_INVOICE_COLUMNS),
    ]
    measures = [*yoy_columns, "shown_units", "ticket", "locations"]
    return sum_by(
        locations.join(store_lookup, "code"), [*RUN_PERIOD_KEYS, "store"], measures
    )


def _build_ledger_documents(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> DataFrame:
    """Aggregate invoices, minus credit notes, plus manual journals by named profit centre."""
    ledgers = {spec.country: spec.ledger}
    sources = sources.during("ledger_document", DayBoundary("doc_date"), calendar)
    sources = sources.during("journal_entry", DayBoundary("ref_date"), calendar)
    lines = get_revenue_lines(
        sources["ledger_document"], sources["journal_entry"], ledgers, calendar
    )
    return _aggregate_by_profit_centre(lines, sources, spec, calendar)


def _build_journal_postings(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> DataFrame:
    """Aggregate journal postings, net of header discounts, by named profit centre."""
    lines = get_journal_revenue_lines(sources, spec.country, spec.ledger, calendar)
    return _aggregate_by_profit_centre(lines, sources, spec, calendar)


def _aggregate_by_profit_centre(
    lines: DataFrame, sources: Sources, spec: ReportSpec, calendar: Calendar
) -> DataFrame:
    store_lookup = get_unique_store_names(
        sources, spec.country, spec.ledger.code_column
    )
    centre_totals = with_centre_store(
        period_totals(lines, calendar, ["centre"]), store_lookup, spec.ledger
    )
    return _aggregate_report_rows(centre_totals, spec, ["store"], _AMOUNT_COLUMNS)


def _aggregate_report_rows(
    totals: DataFrame,
    spec: ReportSpec,
    keys: Sequence[str | Column],
    measures: Sequence[str],
) -> DataFrame:
    aggregate = side_by_side if spec.growth else sum_by
    return aggregate(totals, [*RUN_PERIOD_KEYS, *keys], measures)


_BUILDERS = {
    "till_stores": _build_till_stores,
    "till_branches": _build_till_branches,
    "till_users": _build_till_users,
    "mapped_users": _build_mapped_users,
    "tills_and_orders": _build_tills_and_orders,
    "flat_invoices": _build_flat_invoices,
    "movements": _build_movements,
    "ledger_documents": _build_ledger_documents,
    "journal_postings": _build_journal_postings,
}
