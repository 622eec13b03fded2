"""Render the email for a report run: its status, subject and HTML body in the report's layout."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import any_of, first_match
from tillbook.functions.dates import PERIOD_TITLES, format_spanish_date
from tillbook.functions.formats import format_grouped_number, format_percent
from tillbook.functions.text import escape_html, replace_text
from tillbook.plans.calendar import PERIODS, Period
from tillbook.plans.spec import ReportSpec
from tillbook.reports.html import (
    page,
    table_body,
    table_header,
    table_row,
    titled_table,
)

# Email subjects, and titles of the tables that follow each period's store table in the year-over-year layout.
SUBJECT = "Informe de ventas"
ERROR_SUBJECT = "Error en el Informe de Ventas"
CHANNEL_TITLES = {
    "day": "CANAL MODERNO FECHA A FECHA",
    "mtd": "CANAL MODERNO ACUMULADO",
}
GRAND_TOTAL_TITLES = {"day": "TOTAL FECHA A FECHA", "mtd": "TOTAL ACUMULADO"}

# The status of a run whose report could not be computed.
FAILED = "failed"

NO_RATE_WARNING = (
    "<p><strong>Sin tasa de cambio válida: faltan las cifras en USD.</strong></p>"
)
_NO_SALES_MESSAGES = {
    "day": "No hay ventas del día.",
    "mtd": "No hay ventas en el acumulado del mes.",
}
_YEAR, _PRIOR_YEAR = "{year}", "{prior_year}"


class MailTable(NamedTuple):
    """A table in an email: its title (without the date suffix) and the SQL predicate that selects its rows."""

    title: str
    rows: str


def get_mail_tables(spec: ReportSpec) -> list[MailTable]:
    """Return the report's tables in display order: daily tables first, then month-to-date tables."""
    if spec.layout == "ticket":
        sections = [(PERIOD_TITLES, "true")]
    else:
        sections = [
            (PERIOD_TITLES, "section = 'stores'"),
            (CHANNEL_TITLES, "section = 'channel'"),
            (GRAND_TOTAL_TITLES, "row_kind = 'total'"),
        ]
    return [
        MailTable(titles[period], f"period = '{period}' AND {predicate}")
        for period in PERIODS
        for titles, predicate in sections
    ]


def render_mails(rows: DataFrame, runs: DataFrame, spec: ReportSpec) -> DataFrame:
    """Render one email per row of ``runs`` (``run_date``, ``rate``), with the counts that determine its ``status``.

    The status is ``empty`` if a required period has no store rows, in which case the email is an error notice.
    It is ``no_rate`` if the USD exchange rate is missing, which adds a warning at the top, and otherwise ``ok``.
    """
    return build_mail_renderer(spec)(rows, runs)


def build_mail_renderer(
    spec: ReportSpec,
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return ``render_mails`` for one report, so its many expressions can be built while the rows are computed."""
    cells = _build_table_cells(spec)
    tables = get_mail_tables(spec)
    markup = table_row("row_no", list(cells.values()))
    agg_exprs = [
        F.expr("collect_list(run) AS runs"),
        *(
            F.expr(f"count_if(row_kind = 'store' AND period = '{p}') AS {p}_rows")
            for p in PERIODS
        ),
        F.expr("sum(if(row_kind = 'store' AND period = 'mtd', sales, 0)) AS mtd_sales"),
        *(
            table_body(table.rows).alias(f"body_{index}")
            for index, table in enumerate(tables)
        ),
    ]
    year_replacements = {
        _YEAR: F.expr("string(year(run_date - 1))"),
        _PRIOR_YEAR: F.expr("string(year(run_date - 1) - 1)"),
    }
    label_columns = {
        "status": run_status(spec.required_periods),
        "day_label": format_spanish_date(F.date_sub("run_date", 1)),
        "header": replace_text(F.lit(table_header(["#", *cells])), year_replacements),
    }

    subject = F.lit(f"{SUBJECT} {spec.country_name}")
    body_parts = [F.when(~F.col("has_rate"), NO_RATE_WARNING)] + [
        titled_table(
            F.concat(F.lit(f"{table.title} "), "day_label"),
            F.col("header"),
            f"body_{index}",
        )
        for index, table in enumerate(tables)
    ]
    empty_reason = F.concat_ws(
        " ", *(F.when(F.expr(f"{p}_rows = 0"), _NO_SALES_MESSAGES[p]) for p in PERIODS)
    )
    document = {"subject": subject, "html": page(escape_html(subject), body_parts)}
    is_empty = F.expr("status = 'empty'")
    mail_columns = {
        name: F.when(is_empty, text).otherwise(document[name])
        for name, text in build_error_notice(spec, empty_reason).items()
    }

    def render(rows: DataFrame, runs: DataFrame) -> DataFrame:
        # Union the runs with the rows before grouping to preserve runs with no rows and avoid a join.
        runs = runs.selectExpr("run_date", "struct(*) AS run")
        rows_and_runs = rows.withColumn("markup", markup).unionByName(
            runs, allowMissingColumns=True
        )
        mails = (
            rows_and_runs.groupBy("run_date")
            .agg(*agg_exprs)
            .selectExpr("* EXCEPT (run_date, runs)", "inline(runs)")
        )
        return (
            mails.withColumn("has_rate", F.isnotnull("rate"))
            .withColumns(label_columns)
            .withColumns(mail_columns)
        )

    return render


def run_status(required_periods: Sequence[Period]) -> Column:
    """Derive a run's status from its ``day_rows``, ``mtd_rows`` and ``has_rate`` columns."""
    is_empty = any_of(F.expr(f"{period}_rows = 0") for period in required_periods)
    return first_match(
        {"empty": is_empty, "no_rate": ~F.col("has_rate")}, otherwise="ok"
    )


def build_error_notice(spec: ReportSpec, reason: Column) -> dict[str, Column]:
    """Return the ``subject`` and ``html`` columns of the error notice sent instead of a report."""
    subject = F.lit(f"{ERROR_SUBJECT} {spec.country_name}")
    title = escape_html(subject)
    body = F.format_string("<h2>%s</h2>\n<p>%s</p>", title, escape_html(reason))
    return {"subject": subject, "html": page(title, [body])}


def _build_table_cells(spec: ReportSpec) -> dict[str, Column]:
    """Map each column header to its formatted value. If the local currency is USD, duplicate headers collapse."""
    style, currency = spec.number_style, spec.currency

    def format_units(name: str) -> Column:
        return format_grouped_number(name, 3, style, trim_zeros=True)

    if spec.layout == "ticket":
        measure_cells = {
            f"Día {_YEAR} ({currency})": format_grouped_number(
                "sales", spec.sales_places, style
            ),
            f"Día {_YEAR} (USD)": format_grouped_number("sales_usd", 2, style),
            f"Unid {_YEAR}": format_units("units"),
            f"Trx {_YEAR}": format_grouped_number("invoices", 0, style),
            f"Ticketpr {_YEAR} ({currency})": format_grouped_number(
                "ticket", spec.ticket.places, style, trim_zeros=True
            ),
            f"Ticketpr {_YEAR} (USD)": format_grouped_number(
                "ticket_usd", spec.ticket.places, style
            ),
        }
    else:
        sales_growth_header = (
            "% Crec Vta (USD)" if spec.rate.source == "table" else "% Crec Vta"
        )
        measure_cells = {
            f"Dia {_PRIOR_YEAR} ({currency})": format_grouped_number(
                "sales_ly", spec.sales_places, style
            ),
            f"Unid {_PRIOR_YEAR}": format_units("units_ly"),
            f"Dia {_YEAR} ({currency})": format_grouped_number(
                "sales", spec.sales_places, style
            ),
            f"Unid {_YEAR}": format_units("units"),
            f"Dia {_PRIOR_YEAR} (USD)": format_grouped_number("sales_usd_ly", 2, style),
            f"Dia {_YEAR} (USD)": format_grouped_number("sales_usd", 2, style),
            sales_growth_header: format_percent(
                F.expr("if(row_no > 0, zeroifnull(sales_growth), sales_growth)"), style
            ),
            "% Crec Unid": format_percent(
                F.expr("if(row_no > 0, zeroifnull(units_growth), units_growth)"), style
            ),
        }
    return {"Store": escape_html("store"), **measure_cells}
