"""Fitted models: forecasts, baselines, segments and product classification."""

from tillbook.models.forecasts import month_end_projection, store_sales_forecast
from tillbook.models.products import non_merchandise_classifier, price_elasticity
from tillbook.models.stores import store_day_baseline, store_segments

__all__ = [
    "month_end_projection",
    "non_merchandise_classifier",
    "price_elasticity",
    "store_day_baseline",
    "store_sales_forecast",
    "store_segments",
]
