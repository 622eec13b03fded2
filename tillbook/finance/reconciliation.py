"""Reconcile journal entries with their source documents and check that they balance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.ledger import DOCUMENT_TYPES, document_sign
from tillbook.functions.classify import is_revenue_account
from tillbook.functions.columns import first_match
from tillbook.functions.numbers import net_of_percent_discount, sum_amounts
from tillbook.operators.frames import sums, cast_to_schema
from tillbook.rules import LEDGERS
from tillbook.sources.tables import Sources


def journal_document_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the documents whose revenue does not reconcile with the journal, each with its first matching ``issue``.

    These mismatches explain the differences between document-based and journal-based reports. Documents and entries
    are unioned and aggregated rather than joined, which avoids skew when many entries reference the same document.
    """
    sources = Sources(spark, source_dir)
    document_keys = ["country", "obj_type", "doc_entry"]
    revenue_lines = F.filter(
        "doc_lines", lambda line: is_revenue_account(line["acct_code"])
    )
    net_amounts = F.transform(
        revenue_lines,
        lambda line: net_of_percent_discount(line["line_total"], "disc_prcnt"),
    )
    documents = sources["ledger_document"].select(
        *document_keys,
        (document_sign("obj_type") * sum_amounts(net_amounts)).alias("document_net"),
        "doc_date",
    )
    entries = (
        sources["journal_entry"]
        .where("created_by IS NOT NULL")
        .withColumnsRenamed({"trans_type": "obj_type", "created_by": "doc_entry"})
        .select(*document_keys, _sum_posted_revenue().alias("journal_net"), "ref_date")
    )
    issue_conditions = {
        "no_document": F.expr("document_net IS NULL"),
        "unposted": F.expr("entries = 0"),
        "posted_twice": F.expr("entries > 1"),
        "amount": F.expr("document_net <> journal_net"),
        "date": F.expr("same_date IS NOT TRUE"),
    }
    document_totals = (
        documents.unionByName(entries, allowMissingColumns=True)
        .where(
            F.col("country").isin(*LEDGERS) & F.col("obj_type").isin(*DOCUMENT_TYPES)
        )
        .groupBy(*document_keys)
        .agg(
            *sums("document_net", "journal_net"),
            F.expr("count(journal_net) AS entries"),
            F.expr("date(max(doc_date)) = date(max(ref_date)) AS same_date"),
        )
    )
    return cast_to_schema(
        document_totals.withColumn("issue", first_match(issue_conditions)).where(
            "issue IS NOT NULL"
        ),
        """country string, obj_type string, doc_entry bigint, issue string, entries bigint,
        document_net decimal(18,2), journal_net decimal(18,2)""",
    )


def unbalanced_journal_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the entries that have no lines or whose debits and credits differ, with their posted revenue."""
    entries = (
        Sources(spark, source_dir)["journal_entry"]
        .withColumns(
            {
                "entry_date": F.expr("date(ref_date)"),
                "line_count": F.size("entry_lines"),
                "debit": sum_amounts("entry_lines.debit"),
                "credit": sum_amounts("entry_lines.credit"),
            }
        )
        .where("line_count = 0 OR debit <> credit")
        .withColumns(
            {"difference": F.expr("debit - credit"), "revenue": _sum_posted_revenue()}
        )
    )
    return cast_to_schema(
        entries,
        """trans_id bigint, country string, trans_type string, entry_date date, line_count bigint,
        debit decimal(18,2), credit decimal(18,2), difference decimal(18,2), revenue decimal(18,2)""",
    )


def _sum_posted_revenue() -> Column:
    """Sum credit minus debit over the entry's lines that post to its country's revenue accounts."""
    revenue_lines = F.filter(
        "entry_lines", lambda line: is_revenue_account(line["account"])
    )
    return sum_amounts(
        F.transform(
            revenue_lines,
            lambda line: F.zeroifnull(line["credit"]) - F.zeroifnull(line["debit"]),
        )
    )
