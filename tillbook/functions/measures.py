"""Growth and average ticket metrics, with country-specific handling of division by zero."""

from decimal import Decimal
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, column
from tillbook.functions.numbers import percent, safe_divide
from tillbook.rules import TICKET_UPLIFT

GrowthPolicy = Literal[
    "standard", "closed_is_zero", "closed_is_hundred", "absent_is_null"
]
TicketFallback = Literal["null", "zero", "sales"]

_CLOSED_STORE_GROWTH = {"closed_is_zero": 0, "closed_is_hundred": 100}


def growth_pct(
    current: ColumnOrName, prior: ColumnOrName, policy: GrowthPolicy = "standard"
) -> Column:
    """Compute percentage growth to two decimal places. A zero or null ``prior`` always gives 100.

    ``policy`` sets the result for a store with no current sales: -100 (``standard``), 0 or 100.
    ``absent_is_null`` behaves like ``standard``, except that a null ``current`` gives null.
    """
    prior = F.zeroifnull(prior)
    current = column(current) if policy == "absent_is_null" else F.zeroifnull(current)
    growth = F.when(prior == 0, 100)
    if policy in _CLOSED_STORE_GROWTH:
        growth = growth.when(current == 0, _CLOSED_STORE_GROWTH[policy])
    return growth.otherwise(percent(current - prior, prior))


def total_growth_from_sums(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """Compute growth for a total row, using a denominator of 1 when the prior total is zero."""
    return percent(
        column(current) - column(prior), F.coalesce(F.nullifzero(prior), F.lit(1))
    )


def total_growth_from_mean(
    summed_growth: ColumnOrName, row_count: ColumnOrName
) -> Column:
    """Compute growth for a total row as the unweighted mean of its detail rows, or null if there are none."""
    return safe_divide(F.zeroifnull(summed_growth), row_count)


def average_ticket(
    sales: ColumnOrName,
    invoices: ColumnOrName,
    fallback: TicketFallback = "null",
    places: int = 0,
) -> Column:
    """Compute sales per invoice. ``fallback`` sets the result when there are no invoices; null sales give null."""
    if fallback == "sales":
        return safe_divide(sales, F.greatest(invoices, F.lit(1)), places)
    ticket = safe_divide(sales, invoices, places)
    if fallback == "zero":
        return F.when(F.isnotnull(sales), F.zeroifnull(ticket))
    return ticket


def uplifted_line_ticket(
    sales: ColumnOrName, line_count: ColumnOrName, factor: Decimal = TICKET_UPLIFT
) -> Column:
    """Compute the transaction log's ticket: uplifted sales per line (not per invoice), rounded to a whole number."""
    return safe_divide(column(sales) * factor, line_count, 0)
