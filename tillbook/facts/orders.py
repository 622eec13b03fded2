"""Sales order lines, which Guatemala reports alongside its POS sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.facts.pos import apply_product_rule
from tillbook.operators.periods import with_business_date, is_within_calendar
from tillbook.plans.calendar import Calendar
from tillbook.plans.spec import ProductRule, ReportSpec
from tillbook.rules import CONFIRMED_STATES, INVOICED
from tillbook.sources.dated import DayBoundary
from tillbook.sources.schemas import SALE_PRODUCT_FK
from tillbook.sources.tables import Sources


def confirmed_order_lines(sources: Sources) -> DataFrame:
    """Return confirmed order lines with the order's timestamp and user, and the invoiced amount in local currency.

    ``sales`` is null for a USD line whose order has a null or zero exchange rate.
    """
    return (
        sources["sale_order_line"]
        .where(F.col("state").isin(*CONFIRMED_STATES))
        .withColumn("invoiced", F.zeroifnull("untaxed_amount_invoiced"))
        .selectExpr(
            "id AS line_id",
            "_metadata.row_index",
            "order_id",
            "product_id",
            "order_uid AS user_id",
            "date_order AS event_ts",
            "loaded_at",
            "if(x_studio_moneda = 'USD', try_divide(invoiced, currency_rate), invoiced) AS sales",
            "coalesce(qty_invoiced, 0) AS units",
            "1 AS line_count",
        )
    )


def invoiced_order_lines(sources: Sources) -> DataFrame:
    """Return fully invoiced lines with their own timestamp and user, and the ordered amount in its source currency."""
    return (
        sources["sale_order_line"]
        .where(F.col("invoice_status") == INVOICED)
        .selectExpr(
            "id AS line_id",
            "_metadata.row_index",
            "order_id",
            "product_id",
            "create_uid AS user_id",
            "create_date AS event_ts",
            "loaded_at",
            "coalesce(price_subtotal, 0) AS sales",
            "coalesce(qty_invoiced, 0) AS units",
            "1 AS line_count",
        )
    )


def get_reported_order_lines(
    sources: Sources, spec: ReportSpec, calendar: Calendar
) -> DataFrame:
    """Return the sales order lines that the report includes for the calendar's dates."""
    use_confirmed = spec.orders.basis == "confirmed_orders"
    reader, ts_col = (
        (confirmed_order_lines, "date_order")
        if use_confirmed
        else (invoiced_order_lines, "create_date")
    )
    sources = sources.during(
        "sale_order_line", DayBoundary(ts_col, spec.cutoff_hour), calendar
    )
    if spec.orders.products != ProductRule():
        in_period = is_within_calendar(ts_col, calendar, spec.cutoff_hour)
        sources = sources.where("sale_order_line", in_period).sliced("sale_order_line")
    lines = with_business_date(reader(sources), "event_ts", calendar, spec.cutoff_hour)
    return apply_product_rule(lines, sources, spec.orders.products, SALE_PRODUCT_FK)
