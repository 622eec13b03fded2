"""Reproduce each fault in the legacy emails as an alternative computation of a report's figures.

``iter_fault_steps`` starts from the current figures and applies one fault at a time to reach the mailed ones.
Legacy join fan-out is simulated on subtotals, so individual lines are never actually duplicated.
"""

from collections.abc import Iterator
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.facts.journal import (
    get_journal_revenue_lines,
    prefilter_journal_sources,
    prefilter_posted_documents,
)
from tillbook.facts.ledger import (
    DOCUMENT_TYPES,
    get_document_lines,
    document_sign,
    equal_discount_share,
    get_manual_journal_lines,
    get_revenue_lines,
    with_centre_store,
)
from tillbook.facts.pos import users
from tillbook.functions.formats import format_grouped_number
from tillbook.functions.measures import average_ticket
from tillbook.operators.frames import MEASURES, sum_by
from tillbook.operators.periods import (
    RUN_PERIOD_KEYS,
    with_business_date,
    period_totals,
    side_by_side,
)
from tillbook.operators.skew import salted_join
from tillbook.plans.calendar import Calendar
from tillbook.plans.spec import ReportSpec
from tillbook.reports.figures import (
    active_branches,
    seller_subtotals,
    split_sections,
    store_figures,
    user_till_subtotals,
)
from tillbook.reports.rows import build_report_calendar
from tillbook.rules import (
    CHANNEL,
    CUTOFF_HOUR,
    LOOKUP_CODE_COLUMNS,
    MANUAL_JOURNAL,
    RUN_HOUR,
)
from tillbook.sources.lookups import get_lookup_rows
from tillbook.sources.schemas import ENTRY_DOCUMENT_FK, SCHEMAS
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint

# The period bounds used by each country's legacy email.
WINDOW_RULES = {
    "BO": "whole_month",
    "CR": "shifted_run",
    "GT": "shifted_run",
    "HN": "whole_month",
    "MX": "whole_month",
    "PA": "through_run_date",
    "PE": "through_next_month",
    "SV": "whole_month",
    "VE": "through_next_month",
}
# Reports whose legacy total was computed by parsing each row's formatted sales amount.
TRUNCATED_TOTAL_REPORTS = ("report_hn", "report_hn_all_units")

FaultSteps = Iterator[tuple[str, DataFrame]]

_ROW_KEYS = (*RUN_PERIOD_KEYS, "store")
_AMOUNT_COLUMNS = ("sales", "units")


def iter_fault_steps(sources: Sources, spec: ReportSpec, run_date: date) -> FaultSteps:
    """Yield a report's ``rebuilt`` figures, then its figures after cumulatively applying each relevant fault."""
    calendar = build_report_calendar(spec, [run_date])
    legacy_calendar = build_report_calendar(with_legacy_bounds(spec), [run_date])
    if spec.model == "journal_postings":
        sources = prefilter_posted_documents(
            sources, spec.country, [calendar, legacy_calendar]
        )
    yield "rebuilt", store_figures(sources, spec, calendar)

    sources = sources.view(partial(_filter_loaded_by_run, run_date))
    yield "late_rows", store_figures(sources, spec, calendar)

    sources = sources.view(partial(_shift_last_second_to_next_day, run_date))
    yield "date_bounds", store_figures(sources, spec, legacy_calendar)
    if spec.model in _FAULT_STEPS_BY_MODEL:
        for cause, figures in _FAULT_STEPS_BY_MODEL[spec.model](
            sources, spec, legacy_calendar
        ):
            yield cause, split_sections(figures, spec)


def with_legacy_bounds(spec: ReportSpec) -> ReportSpec:
    """Return a copy of the spec that uses the legacy email's period bounds."""
    return replace(spec, window_rule=WINDOW_RULES[spec.country])


def with_truncated_total(rows: DataFrame, spec: ReportSpec) -> DataFrame:
    """Recompute finalized rows' totals from formatted sales truncated at the second comma (1,234,567 -> 1234)."""
    truncated_sales = F.replace(
        F.substring_index(format_grouped_number("sales", 2), ",", 2), F.lit(",")
    )
    is_store = F.expr("row_kind = 'store'")
    total = F.sum(F.when(is_store, truncated_sales.cast("decimal(18,2)"))).over(
        Window.partitionBy(*RUN_PERIOD_KEYS)
    )
    ticket = average_ticket("sales", "invoices", spec.ticket.total_fallback)
    return rows.withColumn(
        "sales", F.when(is_store, F.col("sales")).otherwise(total)
    ).withColumn("ticket", F.when(is_store, F.col("ticket")).otherwise(ticket))


def _filter_loaded_by_run(run_date: date, table: str, rows: DataFrame) -> DataFrame:
    if "loaded_at" not in SCHEMAS[table].names:
        return rows
    return rows.where(f"loaded_at <= TIMESTAMP_NTZ '{run_date} {RUN_HOUR}:00'")


def _shift_last_second_to_next_day(
    run_date: date, table: str, rows: DataFrame
) -> DataFrame:
    """Reproduce the legacy cutoff, which ended the reported day on its last whole second.

    Rows in the remaining fraction of a second are shifted to the next day, so they are only included
    in a monthly period that extends past the reported day.
    """
    cutoff = f"TIMESTAMP_NTZ '{run_date} {CUTOFF_HOUR}:00'"
    for ts_column in {"create_date", "date_order"}.intersection(SCHEMAS[table].names):
        in_last_second = (
            f"{ts_column} > {cutoff} - INTERVAL 1 SECOND AND {ts_column} < {cutoff}"
        )
        rows = rows.withColumn(
            ts_column, F.expr(f"if({in_last_second}, {cutoff}, {ts_column})")
        )
    return rows


def _till_user_faults(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> FaultSteps:
    """Reproduce the fan-out that multiplied each of a user's till subtotals by the number of tills they sold at."""
    till_count = F.count("*").over(Window.partitionBy(*RUN_PERIOD_KEYS, "user_id"))
    measures = [*_AMOUNT_COLUMNS, "invoices"]
    inflated_subtotals = user_till_subtotals(sources, spec, calendar).withColumns(
        {name: F.col(name) * till_count for name in measures}
    )
    yield "join_duplication", sum_by(inflated_subtotals, _ROW_KEYS, measures)


def _seller_fault_steps(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> FaultSteps:
    """Reproduce the fan-out from joining the two years on user, when a user can have two subtotals per year.

    Matched rows take the prior year's store label. Sales orders of unknown users never match.
    """
    subtotals = (
        seller_subtotals(sources, spec, calendar)
        .join(users(sources).selectExpr("user_id", "true AS known"), "user_id", "left")
        .selectExpr(
            *_ROW_KEYS,
            *_AMOUNT_COLUMNS,
            "side",
            "if(is_order AND known IS NULL, NULL, user_id) AS user_id",
        )
    )
    subtotals = checkpoint(subtotals)
    prior_year = subtotals.where("side = 'prior'").withColumnsRenamed(
        {name: f"{name}_ly" for name in ("store", "side", *_AMOUNT_COLUMNS)}
    )
    joined = subtotals.where("side = 'current'").join(
        prior_year, [*RUN_PERIOD_KEYS, "user_id"], "full"
    )
    labelled = joined.withColumn("store", F.coalesce("store_ly", "store"))
    yield "join_duplication", sum_by(
        labelled, _ROW_KEYS, [*_AMOUNT_COLUMNS, "sales_ly", "units_ly"]
    )


def _movement_fault_steps(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> FaultSteps:
    """Reproduce the fan-out that counted a location once per distinct name in the lookup table."""
    store_lookup = get_lookup_rows(
        sources, spec.country, LOOKUP_CODE_COLUMNS["VE"]
    ).distinct()
    yield "repeated_lookup", active_branches(sources, spec, calendar, store_lookup)


def _document_fault_steps(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> FaultSteps:
    """Reproduce the fan-out that counted a profit centre once per matching lookup row."""
    ledgers = {spec.country: spec.ledger}
    lines = get_revenue_lines(
        sources["ledger_document"], sources["journal_entry"], ledgers, calendar
    )
    yield "repeated_lookup", side_by_side(
        _totals_per_lookup_row(lines, sources, spec, calendar),
        _ROW_KEYS,
        _AMOUNT_COLUMNS,
    )


def _journal_fault_steps(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> FaultSteps:
    """Reproduce duplicate lookup rows and postings, then reassign centres with no current sales to the channel."""
    sources = prefilter_journal_sources(sources, spec.country, calendar)
    lines = get_journal_revenue_lines(sources, spec.country, spec.ledger, calendar)
    yield "repeated_lookup", side_by_side(
        _totals_per_lookup_row(lines, sources, spec, calendar),
        _ROW_KEYS,
        _AMOUNT_COLUMNS,
    )

    lines = _revenue_with_duplicated_postings(sources, spec, calendar)
    centre_totals = checkpoint(_totals_per_lookup_row(lines, sources, spec, calendar))
    yield "join_duplication", side_by_side(centre_totals, _ROW_KEYS, _AMOUNT_COLUMNS)

    has_current_sales = F.bool_or(F.expr("side = 'current'")).over(
        Window.partitionBy(*RUN_PERIOD_KEYS, "centre")
    )
    reassigned_totals = centre_totals.withColumn(
        "store", F.when(has_current_sales, F.col("store")).otherwise(CHANNEL)
    )
    yield "closed_store_moved", side_by_side(
        reassigned_totals, _ROW_KEYS, _AMOUNT_COLUMNS
    )


def _totals_per_lookup_row(
    lines: DataFrame, sources: Sources, spec: ReportSpec, calendar: Calendar
) -> DataFrame:
    store_lookup = get_lookup_rows(sources, spec.country, spec.ledger.code_column)
    return with_centre_store(
        period_totals(lines, calendar, ["centre"]), store_lookup, spec.ledger
    )


def _revenue_with_duplicated_postings(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> DataFrame:
    """Return journal revenue with each journal line joined to all of its document's lines on the same account.

    Discounts were joined on document number alone. An entry of any type, even a payment, therefore matched
    the discounts of both the invoice and the credit note with that number, and its lines counted once per match.
    """
    ledgers = {spec.country: spec.ledger}
    country_filter = F.col("country") == spec.country
    documents = sources["ledger_document"].where(
        country_filter & F.col("obj_type").isin(*DOCUMENT_TYPES)
    )
    account_totals = sum_by(
        get_document_lines(documents, ledgers).withColumn(
            "sales", document_sign("doc_type") * F.col("gross")
        ),
        ["doc_type", "doc_id", "account"],
    )
    discounts = (
        documents.where("disc_sum <> 0 AND size(doc_lines) > 0")
        .withColumn(
            "share",
            (document_sign("obj_type") * equal_discount_share()).cast("decimal(24,6)"),
        )
        .groupBy(F.expr("doc_entry AS doc_id"))
        .agg(F.expr("sum(share) AS shares"), F.expr("count(*) AS discounts"))
    )
    entries = sources["journal_entry"].where(
        country_filter & (F.col("trans_type") != MANUAL_JOURNAL)
    )
    postings = (
        with_business_date(entries, "ref_date", calendar)
        .withColumnsRenamed({"trans_type": "doc_type", "created_by": "doc_id"})
        .selectExpr(
            "trans_id", "doc_type", "doc_id", "business_date", "inline(entry_lines)"
        )
        .where(F.col("account").isin(*spec.ledger.accounts))
    )
    hot_keys = sources.hot_keys(ENTRY_DOCUMENT_FK)
    postings = salted_join(
        postings,
        account_totals,
        ["doc_id", "doc_type", "account"],
        hot_keys,
        "trans_id",
        "left",
    )
    posted_lines = (
        salted_join(postings, discounts, ["doc_id"], hot_keys, "trans_id", "left")
        .fillna({"sales": 0, "units": 0, "shares": 0, "line_count": 1, "discounts": 1})
        .selectExpr(
            "business_date",
            "profit_code AS centre",
            "CAST(sales * discounts AS DECIMAL(24, 6)) - shares * line_count AS sales",
            "units * discounts AS units",
            "line_count",
        )
    )
    manual_lines = get_manual_journal_lines(sources["journal_entry"], ledgers, calendar)
    return posted_lines.unionByName(
        manual_lines.select("business_date", "centre", *MEASURES)
    )


_FAULT_STEPS_BY_MODEL = {
    "till_users": _till_user_faults,
    "tills_and_orders": _seller_fault_steps,
    "movements": _movement_fault_steps,
    "ledger_documents": _document_fault_steps,
    "journal_postings": _journal_fault_steps,
}
