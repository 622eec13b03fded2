"""Store, product and growth analytics built on the same sales lines as the reports."""

from tillbook.analytics.estimates import (
    approx_frequent_products,
    approx_invoice_counts,
    approx_ticket_percentiles,
    audit_order_sample,
)
from tillbook.analytics.growth import (
    growth_policy_comparison,
    like_for_like_growth,
    weekday_aligned_growth,
)
from tillbook.analytics.price_volume import price_volume_mix
from tillbook.analytics.products import (
    basket_pairs,
    product_abc_classes,
    product_affinity_groups,
    top_products,
)
from tillbook.analytics.stores import (
    branch_user_groups,
    running_store_sales,
    sales_rollup,
    silent_store_days,
    store_ranking,
    store_sales_anomalies,
)

__all__ = [
    "approx_frequent_products",
    "approx_invoice_counts",
    "approx_ticket_percentiles",
    "audit_order_sample",
    "basket_pairs",
    "branch_user_groups",
    "growth_policy_comparison",
    "like_for_like_growth",
    "price_volume_mix",
    "product_abc_classes",
    "product_affinity_groups",
    "running_store_sales",
    "sales_rollup",
    "silent_store_days",
    "store_ranking",
    "store_sales_anomalies",
    "top_products",
    "weekday_aligned_growth",
]
