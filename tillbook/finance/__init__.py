"""Currency conversion, revenue breakdowns and accounting reconciliation."""

from tillbook.finance.dollars import (
    constant_currency_growth,
    group_sales_usd,
    rate_source_gap,
    sales_at_table_rate,
    user_rate_fallback,
)
from tillbook.finance.order_bridge import order_revenue_reconciliation
from tillbook.finance.reconciliation import (
    journal_document_reconciliation,
    unbalanced_journal_entries,
)
from tillbook.finance.refunds import refund_matching
from tillbook.finance.revenue import (
    channel_mix,
    header_discount_allocation,
    net_revenue_bridge,
)

__all__ = [
    "channel_mix",
    "constant_currency_growth",
    "group_sales_usd",
    "header_discount_allocation",
    "journal_document_reconciliation",
    "net_revenue_bridge",
    "order_revenue_reconciliation",
    "rate_source_gap",
    "refund_matching",
    "sales_at_table_rate",
    "unbalanced_journal_entries",
    "user_rate_fallback",
]
