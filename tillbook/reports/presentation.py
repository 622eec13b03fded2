"""Jobs that format report figures for presentation: totals, display text, HTML documents and CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.facts.flat import get_flat_sales, normalize_invoice_lines
from tillbook.facts.ledger import get_document_lines
from tillbook.facts.pos import STORE_KEYS, get_dated_lines, aggregate_store_receipts
from tillbook.functions.classify import is_channel_centre
from tillbook.functions.dates import month_of, format_period_title
from tillbook.functions.formats import format_grouped_number, format_percent
from tillbook.functions.measures import (
    growth_pct,
    total_growth_from_mean,
    total_growth_from_sums,
)
from tillbook.functions.numbers import truncate_to_integer, percent
from tillbook.functions.text import escape_html
from tillbook.operators.frames import (
    MEASURES,
    sum_by,
    sum_with_invoices,
    cast_to_schema,
)
from tillbook.operators.periods import compare_with_prior_year, running_totals
from tillbook.operators.totals import number_rows, section_and_grand_totals
from tillbook.plans import catalog
from tillbook.plans.calendar import PERIODS
from tillbook.plans.spec import ReportSpec
from tillbook.reports.html import (
    page,
    table_body,
    table_header,
    table_row,
    titled_table,
)
from tillbook.reports.mail import SUBJECT
from tillbook.reports.rows import SECTIONS, TOTAL_LABEL
from tillbook.sources.csv import read_csv_text, write_csv
from tillbook.sources.sinks import spread, build_overwrite_writer, write_table
from tillbook.sources.tables import Sources
from tillbook.storage import resolve_output_folder


def report_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly section and grand totals for the ledger countries, with prior-year figures.

    Total growth is computed with both methods the reports use, from the sums and as the mean across centres, so
    that the two can be compared. A section with no centres still gets a row.
    """
    lines = get_document_lines(Sources(spark, source_dir)["ledger_document"]).where(
        "business_date IS NOT NULL"
    )
    monthly_sales = sum_by(
        lines, ["country", "centre", month_of("business_date").alias("month")]
    )
    centres = compare_with_prior_year(
        monthly_sales.withColumn("units", truncate_to_integer("units")),
        ["country", "centre"],
        MEASURES,
    )
    centre_section = F.when(
        F.isnull("centre") | is_channel_centre("centre"), "channel"
    ).otherwise("stores")
    sum_columns = ("centres", "sales", "sales_ly", "units", "units_ly", "growth")
    totals = (
        centres.withColumns(
            {
                "own_section": centre_section,
                "growth": growth_pct("sales", "sales_ly"),
                "centres": F.lit(1),
            }
        )
        .withColumn("section", F.explode(F.lit([*SECTIONS, "all"])))
        .groupBy("country", "month", "section")
        .agg(
            *(
                F.expr(f"sum(if(section IN (own_section, 'all'), {name}, 0)) AS {name}")
                for name in sum_columns
            ),
            F.expr("sum(line_count) AS lines_in_month"),
        )
        .where("lines_in_month > 0")
        .fillna(0)
        .withColumns(
            {
                "sales_growth": total_growth_from_sums("sales", "sales_ly"),
                "units_growth": total_growth_from_sums("units", "units_ly"),
                "mean_sales_growth": total_growth_from_mean("growth", "centres"),
            }
        )
    )
    return cast_to_schema(
        totals,
        """country string, month date, section string, centres bigint, sales decimal(18,2),
        sales_ly decimal(18,2), units bigint, units_ly bigint, sales_growth decimal(18,2),
        units_growth decimal(18,2), mean_sales_growth decimal(18,2)""",
    )


def report_display_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format daily store figures for Peru and Venezuela as text, using each country's number style."""

    def format_figures(spec: ReportSpec) -> Column:
        style = spec.number_style
        return F.struct(
            format_grouped_number("sales", spec.sales_places, style).alias(
                "sales_text"
            ),
            format_grouped_number("units", 3, style, trim_zeros=True).alias(
                "units_text"
            ),
            F.coalesce(format_percent("share", style), F.lit("")).alias("share_text"),
        )

    daily_sales = sum_by(
        get_flat_sales(Sources(spark, source_dir)),
        ["country", "business_date", "store_key"],
    )
    country_sales = F.sum("sales").over(Window.partitionBy("country", "business_date"))
    return (
        daily_sales.withColumn("country_sales", country_sales)
        .withColumn("share", percent("sales", "country_sales"))
        .withColumn(
            "texts",
            F.when(F.expr("country = 'PE'"), format_figures(catalog.PE)).otherwise(
                format_figures(catalog.VE)
            ),
        )
        .selectExpr(
            "country", "business_date AS sale_date", "store_key AS store", "texts.*"
        )
    )


def report_documents(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_files: bool = False,
) -> DataFrame:
    """Render the ticket report as one HTML document per POS country and run date.

    The documents are written to a table with one row per country and run date, overwriting earlier ones.
    With ``as_files``, each is also written as a UTF-8 file in its own partition folder.
    """
    sources = Sources(spark, source_dir)
    figures = running_totals(
        aggregate_store_receipts(get_dated_lines(sources), sources),
        STORE_KEYS,
        invoices=True,
    )
    table_keys = ["country", "end_date", "period"]
    rows = section_and_grand_totals(
        number_rows(figures, table_keys, ["store"]),
        table_keys,
        ["store"],
        ["sales", "units", "invoices"],
    )
    cells = {
        "Store": F.coalesce(escape_html("store"), F.lit(TOTAL_LABEL)),
        "Ventas": format_grouped_number("sales", 2),
        "Unid": format_grouped_number("units", 2),
        "Trx": F.col("invoices").cast("string"),
    }
    header = F.lit(table_header(["#", *cells]))
    html = page(
        F.concat(F.lit(f"{SUBJECT} "), escape_html("country")),
        [
            titled_table(F.col(f"{period}_title"), header, f"{period}_body")
            for period in PERIODS
        ],
    )
    documents = (
        spread(rows, ["country", "end_date"])
        .withColumn("markup", table_row("row_no", list(cells.values())))
        .groupBy("country", "end_date")
        .agg(
            *(
                F.expr(f"count_if(period = '{p}' AND row_kind = 'store') AS {p}_stores")
                for p in PERIODS
            ),
            *(table_body(f"period = '{p}'").alias(f"{p}_body") for p in PERIODS),
        )
        .where("day_stores > 0")
        .withColumns(
            {
                f"{period}_title": format_period_title(period, "end_date")
                for period in PERIODS
            }
        )
        .withColumns({"run_date": F.date_add("end_date", 1), "html": html})
    )
    folder = resolve_output_folder(spark, output_dir)
    schema = """country string, run_date date, day_title string, mtd_title string, day_stores bigint,
        mtd_stores bigint, html string"""
    written_df = write_table(
        cast_to_schema(documents, schema), f"{folder}/report_documents", ["country"]
    )
    if as_files:
        html_df = spread(
            written_df.select("country", "run_date", "html"), ["country", "run_date"]
        )
        build_overwrite_writer(html_df, ["country", "run_date"]).text(
            f"{folder}/report_document_files"
        )
    return written_df


def result_csv_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export Peru's daily store results as CSV, partitioned by month, and return the data read back from the files.

    The export overwrites the previous one. Reading it back lets consumers verify that the round trip is lossless.
    """
    schema = """document_date date, store_name string, store_departament string, sales decimal(18,2),
        units decimal(18,4), invoices bigint"""
    lines = normalize_invoice_lines(Sources(spark, source_dir)["flat_invoice"])
    column_mapping = {
        "business_date": "document_date",
        "store_key": "store_name",
        "store": "store_departament",
    }
    results = cast_to_schema(
        sum_with_invoices(lines, list(column_mapping)).withColumnsRenamed(
            column_mapping
        ),
        schema,
    )
    month = F.coalesce(F.date_format("document_date", "yyyy-MM"), F.lit("undated"))
    path = f"{resolve_output_folder(spark, output_dir)}/day_results"
    write_csv(results.withColumn("month", month), path, ["month"], replace=True)
    return cast_to_schema(
        read_csv_text(spark, path, [*results.columns, "month"]), schema
    )
