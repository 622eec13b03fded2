"""Accounting revenue derived from the journal, by joining each posting to its source document's lines."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.facts.ledger import (
    DOCUMENT_TYPES,
    document_sign,
    equal_discount_share,
    get_manual_journal_lines,
)
from tillbook.functions.columns import any_of
from tillbook.operators.periods import is_within_calendar
from tillbook.operators.skew import salted_join
from tillbook.plans.calendar import Calendar
from tillbook.rules import LedgerRules
from tillbook.sources.dated import DayBoundary
from tillbook.sources.schemas import ENTRY_DOCUMENT_FK
from tillbook.sources.tables import Sources


def get_journal_revenue_lines(
    sources: Sources, country: str, rules: LedgerRules, calendar: Calendar | None = None
) -> DataFrame:
    """Return each entry's revenue lines: its own lines for a manual journal, otherwise its source document's."""
    if calendar is not None:
        sources = prefilter_journal_sources(sources, country, calendar)
    manual_lines = get_manual_journal_lines(
        sources["journal_entry"], {country: rules}, calendar
    ).selectExpr(
        "doc_id AS trans_id",
        "doc_type AS trans_type",
        "line_pos",
        "business_date",
        "account",
        "centre",
        "0 AS discount_share",
        "sales",
        "units",
        "line_count",
    )
    return _get_posted_document_lines(sources, country, rules).unionByName(manual_lines)


def prefilter_journal_sources(
    sources: Sources, country: str, calendar: Calendar
) -> Sources:
    """Filter journal entries to the country and calendar dates, and prune the documents to match.

    The document filter is approximate, so a few documents that no entry references may remain.
    """
    if sources.is_sliced("journal_entry"):
        return sources
    sources = sources.during("journal_entry", DayBoundary("ref_date"), calendar)
    entry_filter = (F.col("country") == country) & is_within_calendar(
        "ref_date", calendar
    )
    sources = sources.where("journal_entry", entry_filter).sliced(
        "journal_entry", ["create_uid", "loaded_at"]
    )
    return sources.where("ledger_document", sources.joins_to("journal_entry"))


def prefilter_posted_documents(
    sources: Sources, country: str, calendars: Iterable[Calendar]
) -> Sources:
    """Keep only the documents referenced by the country's entries on the calendars' dates, materialized for reuse."""
    in_period = any_of(
        sources.near_days("journal_entry", DayBoundary("ref_date"), calendar)
        & is_within_calendar("ref_date", calendar)
        for calendar in calendars
    )
    in_country = F.col("country") == country
    period_sources = sources.where("journal_entry", in_country & in_period)
    doc_ids = (
        period_sources["journal_entry"].selectExpr("created_by AS doc_entry").distinct()
    )
    pruned_sources = sources.where(
        "ledger_document", in_country & period_sources.joins_to("journal_entry")
    )
    return pruned_sources.sliced(
        "ledger_document", keep=lambda df: df.join(doc_ids, "doc_entry", "left_semi")
    )


def _get_posted_document_lines(
    sources: Sources, country: str, rules: LedgerRules
) -> DataFrame:
    """Return document lines on the revenue accounts an entry posts to, once per entry, net of their discount share.

    Entries are joined to documents at header level before the lines are exploded. A line-level join would
    duplicate each document line for every journal line on the same account.
    """
    in_country = F.col("country") == country
    posts_revenue = any_of(
        F.array_contains("entry_lines.account", account) for account in rules.accounts
    )
    postings = (
        sources["journal_entry"]
        .where(in_country & F.col("trans_type").isin(*DOCUMENT_TYPES) & posts_revenue)
        .withColumn("centres", _map_accounts_to_centres(rules))
        .selectExpr(
            "trans_id",
            "trans_type",
            "created_by",
            "date(ref_date) AS business_date",
            "centres",
        )
    )
    documents = (
        sources["ledger_document"]
        .where(in_country)
        .withColumn(
            "discount_share", F.zeroifnull(equal_discount_share()).cast("decimal(24,6)")
        )
        .selectExpr(
            "obj_type AS trans_type",
            "doc_entry AS created_by",
            "discount_share",
            "doc_lines",
        )
    )
    return (
        salted_join(
            postings,
            documents,
            ["created_by", "trans_type"],
            sources.hot_keys(ENTRY_DOCUMENT_FK),
            "trans_id",
        )
        .withColumn("sign", document_sign("trans_type"))
        .selectExpr("*", "posexplode(doc_lines) AS (line_pos, line)")
        .where("map_contains_key(centres, line.acct_code)")
        .selectExpr(
            "trans_id",
            "trans_type",
            "line_pos",
            "business_date",
            "line.acct_code AS account",
            "centres[line.acct_code] AS centre",
            "discount_share",
            "sign * (coalesce(line.line_total, 0) - discount_share) AS sales",
            "sign * coalesce(line.quantity, 0) AS units",
            "1 AS line_count",
        )
    )


def _map_accounts_to_centres(rules: LedgerRules) -> Column:
    """Map each revenue account that the entry posts to its minimum profit centre code, which may be null."""

    def build_map_entry(account: Column) -> Column:
        account_lines = F.filter("entry_lines", lambda line: line["account"] == account)
        return F.struct(account, F.array_min(account_lines["profit_code"]))

    posted_accounts = F.array_intersect(
        F.lit(list(rules.accounts)), "entry_lines.account"
    )
    # Keep the map non-nullable; otherwise Spark would build it for every entry just to evaluate an IS NOT NULL filter.
    return F.coalesce(
        F.map_from_entries(F.transform(posted_accounts, build_map_entry)),
        F.create_map(),
    )
