"""Normalization of the four source models into sales lines, and the jobs that write them as fact tables."""

from tillbook.facts.tables import (
    group_daily_sales,
    journal_sales_fact,
    ledger_sales_fact,
    order_sales_fact,
    pos_sales_fact,
)

__all__ = [
    "group_daily_sales",
    "journal_sales_fact",
    "ledger_sales_fact",
    "order_sales_fact",
    "pos_sales_fact",
]
