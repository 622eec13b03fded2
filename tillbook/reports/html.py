"""Build HTML tables as column expressions, so any number of documents can be rendered in one Spark job.

A document collects one row per store rather than per sales line, so its size does not grow with sales volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, column

# Email clients ignore style sheets, so styles are inline.
_ODD_ROW_STYLE = "background-color:#ffffff"
_EVEN_ROW_STYLE = "background-color:#eef1f6"
_TOTAL_ROW_STYLE = "background-color:#d5dbe8;font-weight:bold"
_TABLE_OPEN_TAG = '<table border="1" cellpadding="4" style="border-collapse:collapse">'
_PAGE_TEMPLATE = (
    '<!DOCTYPE html>\n<html lang="es">\n<head><meta charset="utf-8"><title>%s</title></head>\n'
    '<body style="font-family:sans-serif">\n%s\n</body>\n</html>'
)


def table_row(row_number: ColumnOrName, cells: Sequence[Column]) -> Column:
    """Render a zebra-striped row that starts with its row number. A null row number marks a total row.

    Cells must already be HTML-escaped. Null cells are rendered empty.
    """
    row_number = column(row_number)
    style = (
        F.when(row_number.isNull(), _TOTAL_ROW_STYLE)
        .when(row_number % 2 == 1, _ODD_ROW_STYLE)
        .otherwise(_EVEN_ROW_STYLE)
    )
    content = F.array_join(F.array(row_number.cast("string"), *cells), "</td><td>", "")
    return F.concat(
        F.lit('<tr style="'), style, F.lit('"><td>'), content, F.lit("</td></tr>")
    )


def table_body(condition: str) -> Column:
    """Return an aggregate that concatenates the ``markup`` of matching rows, ordered by ``row_no``, totals last."""
    rows_sql = f"collect_list(struct(row_no IS NULL, row_no, markup)) FILTER (WHERE {condition})"
    return F.expr(f"array_join(sort_array({rows_sql}).markup, '\\n')")


def table_header(labels: Sequence[str]) -> str:
    """Render a header row."""
    return "<tr>" + "".join(f"<th>{label}</th>" for label in labels) + "</tr>"


def titled_table(title: Column, header: Column, body: ColumnOrName) -> Column:
    """Render a heading followed by a table."""
    template = f"<h2>%s</h2>\n{_TABLE_OPEN_TAG}\n<thead>%s</thead>\n<tbody>\n%s\n</tbody>\n</table>"
    return F.format_string(template, title, header, F.coalesce(body, F.lit("")))


def page(title: ColumnOrName, parts: Sequence[Column]) -> Column:
    """Render a complete HTML document, skipping null parts."""
    return F.format_string(_PAGE_TEMPLATE, title, F.concat_ws("\n", *parts))
