"""Build final report rows from aggregated figures: USD conversion, average tickets, growth, row numbers and totals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import (
    TicketFallback,
    average_ticket,
    growth_pct,
    total_growth_from_mean,
    total_growth_from_sums,
)
from tillbook.functions.numbers import truncate_to_integer, safe_divide
from tillbook.operators.currency import to_usd_at_feed_rate, to_usd_at_table_rate
from tillbook.operators.frames import cast_to_schema
from tillbook.operators.literals import literal_table
from tillbook.operators.totals import number_rows, section_and_grand_totals
from tillbook.plans.calendar import PERIODS, Calendar
from tillbook.plans.spec import ReportSpec
from tillbook.reports.figures import ROW_KEYS, store_figures
from tillbook.rules import USD_CURRENCY_ID
from tillbook.sources.rates import get_feed_rates, get_table_rates
from tillbook.sources.tables import Sources

# All reports share this schema; columns that a report does not compute are null.
REPORT_ROW_SCHEMA = """
    run_date date, period string, section string, row_kind string, row_no int,
    store string, store_key string, user_id bigint, store_type string,
    sales decimal(18,2), sales_ly decimal(18,2), sales_usd decimal(18,2), sales_usd_ly decimal(18,2),
    units decimal(18,4), units_ly decimal(18,4), invoices bigint, invoices_ly bigint,
    ticket decimal(18,2), ticket_usd decimal(18,2),
    sales_growth decimal(18,2), units_growth decimal(18,2), invoices_growth decimal(18,2)
"""
SECTIONS = ("stores", "channel")
TOTAL_LABEL = "Total"

_COMPARED_MEASURES = ("sales", "units", "invoices")
_LABEL_COLUMNS = ("store", "store_key", "user_id")


def report_rows(
    sources: Sources,
    spec: ReportSpec,
    run_dates: Sequence[date],
    rates: DataFrame | None = None,
) -> DataFrame:
    """Compute a report's store rows and totals for all ``run_dates`` in a single pass over its sales.

    ``rates`` overrides the report's configured rate source and has the same schema as the result of ``get_run_rates``.
    """
    figures = store_figures(sources, spec, build_report_calendar(spec, run_dates))
    return build_rows_from_figures(
        figures,
        get_run_rates(sources, spec, run_dates) if rates is None else rates,
        spec,
    )


def build_rows_from_figures(
    figures: DataFrame, rates: DataFrame, spec: ReportSpec
) -> DataFrame:
    """Build the same rows as ``report_rows`` from precomputed figures and rates."""
    rows = finalize_rows(figures, rates, spec).withColumn(
        "store_type", F.lit(spec.store_type)
    )
    return cast_to_schema(rows, REPORT_ROW_SCHEMA, missing_as_null=True)


def finalize_rows(figures: DataFrame, runs: DataFrame, spec: ReportSpec) -> DataFrame:
    """Convert, round, number and total the figures for each run in ``runs``, which holds the run keys and ``rate``.

    Totals are summed from the rounded row values, so they always reconcile with the printed table.
    """
    run_keys = [name for name in runs.columns if name != "rate"]
    table_keys = [*run_keys, "period"]
    rows = _build_store_rows(figures.join(F.broadcast(runs), run_keys), spec)
    store_keys = ROW_KEYS.get(spec.model, ("store",))
    order_by = (
        [F.desc("sales"), *store_keys] if spec.order_by == "sales" else store_keys
    )
    if spec.layout == "ticket":
        return _with_totals(number_rows(rows, table_keys, order_by), spec, table_keys)
    sections = runs.select(
        *run_keys, F.explode(F.lit(list(PERIODS))).alias("period")
    ).withColumn("section", F.explode(F.lit(list(SECTIONS))))
    return _with_totals(
        number_rows(rows, [*table_keys, "section"], order_by),
        spec,
        table_keys,
        sections,
    )


def build_report_calendar(spec: ReportSpec, run_dates: Sequence[date]) -> Calendar:
    """Build the calendar of date ranges that the report reads for the given run dates."""
    return Calendar(
        run_dates, with_prior=spec.growth is not None, rule=spec.window_rule
    )


def get_run_rates(
    sources: Sources, spec: ReportSpec, run_dates: Sequence[date]
) -> DataFrame:
    """Return exactly one row per run date with the exchange ``rate`` used for both years, or null if there is none."""
    runs = literal_table(
        sources.spark, [(day,) for day in sorted(set(run_dates))], "run_date date"
    )
    if spec.rate.source == "fixed":
        return runs.withColumn("rate", F.lit(spec.rate.per_usd))
    if spec.rate.source == "feed":
        feed_rates = get_feed_rates(
            sources, [spec.currency], as_quoted=True
        ).selectExpr("rate_date AS run_date", "rate")
        return runs.join(feed_rates, "run_date", "left")
    # As-of join: union the run dates with the quotes, then forward-fill the latest quote.
    quotes = get_table_rates(sources).selectExpr(
        "currency_id", "rate_date AS run_date", "struct(rate) AS quote"
    )
    timeline = quotes.union(runs.selectExpr(str(USD_CURRENCY_ID), "run_date", "NULL"))
    latest_quote = (
        "last(quote, true) OVER (PARTITION BY currency_id ORDER BY run_date) AS latest"
    )
    return (
        timeline.selectExpr("*", latest_quote)
        .where("quote IS NULL")
        .select("run_date", "latest.rate")
    )


def materialize_run_rates(
    sources: Sources, spec: ReportSpec, run_dates: Sequence[date]
) -> DataFrame:
    """Collect ``get_run_rates`` into a literal table, so that a report's rows and its email use the same rates."""
    rates = get_run_rates(sources, spec, run_dates)
    return literal_table(sources.spark, rates.collect(), rates.schema)


def _build_store_rows(figures: DataFrame, spec: ReportSpec) -> DataFrame:
    """Build store rows, computing growth from unrounded figures and USD amounts and tickets from rounded ones."""
    input_columns = figures.columns
    display_columns = {
        "sales": _round_measure("sales", spec.sales_places),
        "units": _round_measure(
            "shown_units" if "shown_units" in input_columns else "units",
            spec.unit_places,
        ),
    }
    if "invoices" in input_columns:
        display_columns["invoices"] = F.zeroifnull("invoices")
    usd_columns = {"sales_usd": _convert_to_usd("sales", spec)}
    if spec.growth:
        decimal_places = {
            "sales": spec.sales_places,
            "units": spec.unit_places,
            "invoices": 0,
        }
        for name in list(display_columns):
            display_columns[f"{name}_ly"] = _round_measure(
                f"{name}_ly", decimal_places[name]
            )
            display_columns[f"{name}_growth"] = growth_pct(
                name, f"{name}_ly", spec.growth
            )
        usd_columns["sales_usd_ly"] = _convert_to_usd("sales_ly", spec)
    rows = figures.withColumns(display_columns).withColumns(usd_columns)

    if "ticket" in input_columns:
        precomputed_tickets = {
            "ticket": F.expr("CAST(ticket AS DECIMAL(18, 2))"),
            "ticket_usd": _convert_to_usd("ticket", spec),
        }
        return rows.withColumns(precomputed_tickets)
    if "invoices" not in input_columns:
        return rows
    ticket_columns = _average_ticket_columns(spec, spec.ticket.row_fallback)
    if spec.ticket.from_unrounded_usd:
        exact_ticket_usd = safe_divide(
            "sales",
            F.expr("rate * CAST(invoices AS DECIMAL(10, 0))"),
            spec.ticket.places,
        )
        ticket_columns["ticket_usd"] = F.coalesce(
            exact_ticket_usd, ticket_columns["ticket_usd"]
        )
    return rows.withColumns(ticket_columns)


def _with_totals(
    rows: DataFrame,
    spec: ReportSpec,
    table_keys: Sequence[str],
    sections: DataFrame | None = None,
) -> DataFrame:
    """Append total rows, truncating each row's units to an integer before summing and recomputing tickets and growth."""
    input_columns = rows.columns
    truncated_units = {
        f"whole_{name}": truncate_to_integer(name)
        for name in ("units", "units_ly")
        if name in input_columns
    }
    measures = [
        name
        for name in input_columns
        if name.startswith((*_COMPARED_MEASURES, "ticket"))
    ]
    rows_with_totals = section_and_grand_totals(
        rows.withColumns(truncated_units),
        table_keys,
        [name for name in _LABEL_COLUMNS if name in input_columns],
        [*measures, *truncated_units],
        sections,
    )

    total_columns = {"store": F.lit(TOTAL_LABEL)}
    total_columns |= {
        name.removeprefix("whole_"): F.col(name) for name in truncated_units
    }
    if "invoices" in input_columns:
        total_columns |= _average_ticket_columns(spec, spec.ticket.total_fallback)
    if sections is not None:
        amount_columns = [
            name
            for name in [*measures, *truncated_units]
            if not name.endswith("_growth")
        ]
        rows_with_totals = rows_with_totals.withColumns(
            {name: F.expr(f"if(row_count = 0, 0, {name})") for name in amount_columns}
        )
    if spec.growth:
        total_columns |= {
            f"{name}_growth": _total_growth(name, spec)
            for name in _COMPARED_MEASURES
            if name in input_columns
        }
    is_store = F.expr("row_kind = 'store'")
    return rows_with_totals.withColumns(
        {
            name: F.when(is_store, F.col(name)).otherwise(total)
            for name, total in total_columns.items()
        }
    )


def _total_growth(measure: str, spec: ReportSpec) -> Column:
    if spec.total_growth == "mean":
        return total_growth_from_mean(f"{measure}_growth", "row_count")
    sum_column = {"sales": "sales_usd", "units": "whole_units", "invoices": "invoices"}[
        measure
    ]
    return total_growth_from_sums(sum_column, f"{sum_column}_ly")


def _average_ticket_columns(
    spec: ReportSpec, fallback: TicketFallback
) -> dict[str, Column]:
    return {
        "ticket": average_ticket("sales", "invoices", fallback, spec.ticket.places),
        "ticket_usd": average_ticket(
            "sales_usd", "invoices", fallback, spec.ticket.places
        ),
    }


def _convert_to_usd(amount: str, spec: ReportSpec) -> Column:
    return (
        to_usd_at_table_rate(amount)
        if spec.rate.source == "table"
        else to_usd_at_feed_rate(amount)
    )


def _round_measure(measure: str, places: int) -> Column:
    return F.expr(f"round(coalesce({measure}, 0), {places})")
