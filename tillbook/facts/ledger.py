"""Accounting revenue derived from ledger documents: invoices, minus credit notes, plus manual journals.

The functions that take ``documents`` or ``entries`` only filter and project, so they also support streaming input.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.classify import is_revenue_account
from tillbook.functions.columns import ColumnOrName, column, first_match
from tillbook.functions.numbers import net_of_percent_discount
from tillbook.operators.periods import with_business_date
from tillbook.plans.calendar import Calendar
from tillbook.rules import (
    CHANNEL,
    CREDIT_NOTE,
    INVOICE,
    LEDGERS,
    MANUAL_JOURNAL,
    LedgerRules,
)

DOCUMENT_TYPES = (INVOICE, CREDIT_NOTE)


def document_sign(doc_type: ColumnOrName) -> Column:
    """Return -1 for a credit note, whose amounts are stored as positive numbers, and 1 for an invoice."""
    return F.when(column(doc_type) == CREDIT_NOTE, -1).otherwise(1)


def equal_discount_share() -> Column:
    """Split ``disc_sum`` evenly across line positions, rounded to six decimals; null if either is missing."""
    return F.expr("round(try_divide(disc_sum, array_max(doc_lines.vis_order) + 1L), 6)")


def get_document_lines(
    documents: DataFrame,
    ledgers: Mapping[str, LedgerRules] = LEDGERS,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Return the revenue lines of invoices and credit notes.

    ``sales`` is net of the header discount and rounded to cents per line. ``sales`` and ``units`` are negated
    for credit notes; ``gross`` is the line total as stored.
    """
    documents = documents.where(
        F.col("country").isin(*ledgers) & F.col("obj_type").isin(*DOCUMENT_TYPES)
    )
    return (
        with_business_date(documents, "doc_date", calendar)
        .selectExpr("*", "posexplode(doc_lines) AS (line_pos, line)")
        .where(is_revenue_account("line.acct_code", ledgers))
        .withColumns(
            {
                "sign": document_sign("obj_type"),
                "net": net_of_percent_discount("line.line_total", "disc_prcnt"),
            }
        )
        .selectExpr(
            "country",
            "obj_type AS doc_type",
            "doc_entry AS doc_id",
            "line_pos",
            "business_date",
            "loaded_at",
            "line.acct_code AS account",
            "line.ocr_code AS centre",
            "coalesce(line.line_total, 0) AS gross",
            "if(sign < 0, -net, net) AS sales",
            "coalesce(if(sign < 0, -line.quantity, line.quantity), 0) AS units",
            "1 AS line_count",
        )
    )


def get_manual_journal_lines(
    entries: DataFrame,
    ledgers: Mapping[str, LedgerRules] = LEDGERS,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Return the revenue lines of manual journal entries. ``sales`` is credit minus debit and ``units`` is 0."""
    entries = entries.where(
        F.col("country").isin(*ledgers) & (F.col("trans_type") == MANUAL_JOURNAL)
    )
    return (
        with_business_date(entries, "ref_date", calendar)
        .selectExpr("*", "posexplode(entry_lines) AS (line_pos, line)")
        .where(is_revenue_account("line.account", ledgers))
        .selectExpr(
            "country",
            "trans_type AS doc_type",
            "trans_id AS doc_id",
            "line_pos",
            "business_date",
            "loaded_at",
            "line.account",
            "line.profit_code AS centre",
            "CAST(0 AS DECIMAL(18, 2)) AS gross",
            "coalesce(line.credit, 0) - coalesce(line.debit, 0) AS sales",
            "CAST(0 AS DECIMAL(18, 4)) AS units",
            "1 AS line_count",
        )
    )


def get_revenue_lines(
    documents: DataFrame,
    entries: DataFrame,
    ledgers: Mapping[str, LedgerRules] = LEDGERS,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Union document and manual journal lines. Amounts are signed, so summing ``sales`` gives net revenue."""
    manual_lines = get_manual_journal_lines(entries, ledgers, calendar)
    return get_document_lines(documents, ledgers, calendar).unionByName(manual_lines)


def with_centre_store(
    df: DataFrame, centre_names: DataFrame, rules: LedgerRules
) -> DataFrame:
    """Look up each row's ``store`` by ``centre`` in ``centre_names``, and record the matching rule in ``route``.

    ``route`` is ``store`` for a named centre. Configured channel centres (``channel``) and centres without
    a name (``unnamed``) are both assigned to the non-store channel.
    """
    store_name = (
        F.nullif("store", F.lit("")) if rules.empty_name_is_missing else F.col("store")
    )
    route = first_match(
        {
            "channel": F.col("centre").isin(*rules.channel_centres),
            "unnamed": store_name.isNull(),
        },
        otherwise="store",
    )
    return (
        df.join(centre_names.withColumnRenamed("code", "centre"), "centre", "left")
        .withColumn("route", route)
        .withColumn(
            "store", F.when(F.col("route") == "store", store_name).otherwise(CHANNEL)
        )
    )
