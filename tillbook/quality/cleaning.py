"""Data cleaning jobs for formatted numbers, exchange rate payloads, store names and invoice sequences."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.facts.pos import get_pos_lines, sum_by_store
from tillbook.functions.columns import first_match
from tillbook.functions.formats import NumberStyle, parse_number
from tillbook.functions.text import normalize_label, title_case
from tillbook.operators.frames import sum_by, cast_to_schema
from tillbook.operators.ordering import with_next_row
from tillbook.rules import CURRENCIES, LEDGERS
from tillbook.sources.lookups import read_lookup_files
from tillbook.sources.rates import parse_feed_payloads, get_feed_quotes
from tillbook.sources.sinks import write_table
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint, resolve_output_folder

_INVOICE_NUMBER_PATTERN = r"\A[A-Za-z0-9]+-[0-9]{1,18}\z"


def typed_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the formatted amount strings from Peru and Venezuela and write all rows to a typed table."""
    sources = Sources(spark, source_dir)
    text_columns = {"gross": "gross_text", "discount": "discount_text"}
    schema = """country string, doc string, sale_date date, gross decimal(18,2), gross_ok boolean,
        discount decimal(18,2), discount_ok boolean"""
    invoices = with_parsed_numbers(
        sources["flat_invoice"], text_columns, "comma"
    ).selectExpr("*", "'PE' AS country", "number AS doc", "document_date AS sale_date")
    movements = with_parsed_numbers(
        sources["branch_movement"], text_columns, "dot"
    ).selectExpr("*", "'VE' AS country", "id AS doc", "f_fecha AS sale_date")
    typed_df = cast_to_schema(invoices, schema).unionByName(
        cast_to_schema(movements, schema)
    )
    return write_table(
        typed_df, f"{resolve_output_folder(spark, output_dir)}/typed_amounts"
    )


def with_parsed_numbers(
    df: DataFrame, text_columns: Mapping[str, str], style: NumberStyle
) -> DataFrame:
    """Add a numeric ``<name>`` column and a ``<name>_ok`` flag for each name-to-column entry in ``text_columns``.

    Null, blank or unparseable values yield 0 and a false flag; they never fail the job or drop the row.
    """
    parsed_df = df.withColumns(
        {name: parse_number(column, style) for name, column in text_columns.items()}
    )
    flags = {f"{name}_ok": F.isnotnull(name) for name in text_columns}
    return parsed_df.withColumns(
        flags | {name: F.zeroifnull(name) for name in text_columns}
    )


def fx_snapshot_rates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build validated daily rates per currency from the stored feed, with a forward-filled effective rate.

    Rows with an effective rate are written to ``daily_rates``. Malformed payloads are written with
    their raw text to ``bad_rate_payloads``.
    """
    sources = Sources(spark, source_dir)
    currency_window = Window.partitionBy("currency").orderBy("rate_date")
    interval_end = F.coalesce(
        F.date_sub(F.lead("rate_date").over(currency_window), 1), "rate_date"
    )
    rates = checkpoint(
        get_feed_quotes(sources, sorted(set(CURRENCIES.values()) - {"USD"}))
        .withColumn("last_day", interval_end)
        .selectExpr(
            "currency",
            "status",
            "rate",
            "posexplode(sequence(rate_date, last_day)) AS (age, day)",
        )
        .selectExpr(
            "day AS rate_date",
            "currency",
            "if(age = 0, status, 'no_feed') AS status",
            "if(age = 0, rate, NULL) AS rate",
        )
        .withColumns(
            {
                "effective_rate": F.last("rate", ignorenulls=True).over(
                    currency_window
                ),
                "effective_date": F.max(
                    F.expr("if(status = 'ok', rate_date, NULL)")
                ).over(currency_window),
            }
        )
    )
    folder = resolve_output_folder(spark, output_dir)
    write_table(rates.where("effective_rate IS NOT NULL"), f"{folder}/daily_rates")
    write_table(
        parse_feed_payloads(sources).where("rates IS NULL").drop("rates"),
        f"{folder}/bad_rate_payloads",
    )
    return rates


def lookup_coverage(spark: SparkSession, source_dir: str, lookup_dir: str) -> DataFrame:
    """Load the lookup files in ``lookup_dir`` and report their coverage of the codes in the sales data."""
    return code_coverage(
        read_lookup_files(spark, lookup_dir), Sources(spark, source_dir)
    )


def code_coverage(lookups: DataFrame, sources: Sources) -> DataFrame:
    """Return the coverage status of each country and code found in ``lookups`` or in the sales data."""
    lookup_codes = lookups.groupBy("country", "code").agg(
        F.expr("min(store) AS store"),
        F.expr("max(store) AS last_store"),
        F.expr("count(*) AS lookup_rows"),
    )
    cost_centres = (
        sources["ledger_document"]
        .where(F.col("country").isin(*LEDGERS))
        .selectExpr("country", "inline(doc_lines)")
        .selectExpr(
            "country", "ocr_code AS code", "line_total AS amount", "1 AS fact_rows"
        )
    )
    locations = sources["branch_movement"].selectExpr(
        "'VE' AS country", "c_localidad AS code", "total AS amount", "1 AS fact_rows"
    )
    fact_codes = sum_by(
        cost_centres.unionByName(locations).where("code <> ''"),
        ["country", "code"],
        ["amount", "fact_rows"],
    )
    status_conditions = {
        "unlisted": F.expr("lookup_rows = 0"),
        "unnamed": F.expr("store IS NULL"),
        "ambiguous": F.expr("store <> last_store"),
        "unused": F.expr("fact_rows = 0"),
    }
    codes = lookup_codes.join(fact_codes, ["country", "code"], "full").fillna(0)
    return cast_to_schema(
        codes.withColumn("status", first_match(status_conditions, "ok")),
        """country string, code string, store string, lookup_rows bigint, fact_rows bigint,
        amount decimal(18,2), status string""",
    )


def store_label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find store names that differ only in case, spacing or accents, preferring the variant with the most lines."""
    sources = Sources(spark, source_dir)
    label_window = Window.partitionBy("country", "match_key")
    stores = (
        sum_by_store(get_pos_lines(sources), sources)
        .withColumns(
            {
                "upper_label": F.upper("store"),
                "title_label": title_case("store"),
                "match_key": normalize_label("store"),
            }
        )
        .withColumns(
            {
                "variants": F.count("*").over(label_window),
                "preferred": F.first("store").over(
                    label_window.orderBy(F.desc("line_count"), "store")
                ),
            }
        )
    )
    return cast_to_schema(
        stores,
        """country string, store string, line_count bigint, sales decimal(18,2), upper_label string,
        title_label string, match_key string, variants bigint, preferred string""",
    )


def invoice_number_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sequence gaps in each invoice series, which may indicate sales missing from the data lake.

    ``date_before`` and ``date_after`` are the dates of the invoices on either side of a gap.
    """
    sequence_numbers = (
        Sources(spark, source_dir)["flat_invoice"]
        .where(F.col("number").rlike(_INVOICE_NUMBER_PATTERN))
        .groupBy(
            F.expr("substring_index(number, '-', 1) AS series"),
            F.expr("bigint(substring_index(number, '-', -1)) AS counter"),
        )
        .agg(
            F.expr("min(document_date) AS first_date"),
            F.expr("max(document_date) AS last_date"),
        )
    )
    return (
        with_next_row(sequence_numbers, "series", "counter", ["first_date"])
        .where("next.counter > counter + 1")
        .selectExpr(
            "series",
            "counter + 1 AS first_missing",
            "next.counter - 1 AS last_missing",
            "next.counter - counter - 1 AS missing",
            "last_date AS date_before",
            "next.first_date AS date_after",
        )
    )
