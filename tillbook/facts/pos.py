"""Point-of-sale (POS) order lines and the orders, sessions, products and users they reference.

Orders, sessions and products all grow with sales volume, so none of them gets a broadcast hint. Where
possible, lines are pre-aggregated by join key, which removes the skew caused by hot orders or sessions.
Otherwise, the ``join_`` functions salt the hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.classify import is_non_merchandise, merchandise_units
from tillbook.functions.dates import business_date, month_of
from tillbook.operators.frames import MEASURES, sum_by
from tillbook.operators.skew import salted_join
from tillbook.plans.spec import ProductRule
from tillbook.rules import ANY_STATE_COUNTRIES, INVOICED
from tillbook.sources.schemas import (
    LINE_ORDER_FK,
    LINE_PRODUCT_FK,
    LINE_USER_FK,
    ORDER_SESSION_FK,
    ForeignKey,
)
from tillbook.sources.tables import Sources

STORE_KEYS = ("country", "store")
STORE_DAY_KEYS = (*STORE_KEYS, "business_date")


def normalize_pos_lines(order_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Map batch or streaming ``pos_order_line`` rows to the common sales line schema."""
    return order_lines.selectExpr(
        "id AS line_id",
        "country",
        "order_id",
        "product_id",
        "create_uid AS user_id",
        "create_date AS line_ts",
        "loaded_at",
        "coalesce(price_subtotal, 0) AS sales",
        "coalesce(qty, 0) AS units",
        "1 AS line_count",
        *extra_columns,
    )


def get_pos_lines(sources: Sources) -> DataFrame:
    """Return all POS lines, including duplicates."""
    return normalize_pos_lines(sources["pos_order_line"])


def get_indexed_lines(sources: Sources) -> DataFrame:
    """Return all POS lines with the ``row_index`` that the ``join_`` functions use for salting.

    The index is the row's position in its file, the only value that distinguishes duplicate lines.
    """
    return normalize_pos_lines(sources["pos_order_line"], "_metadata.row_index")


def get_dated_lines(sources: Sources, *, indexed: bool = False) -> DataFrame:
    """Return POS lines with a non-null timestamp, deriving ``business_date`` and ``month`` from it."""
    line_date = business_date("line_ts")
    lines = get_indexed_lines(sources) if indexed else get_pos_lines(sources)
    return lines.where("line_ts IS NOT NULL").withColumns(
        {"business_date": line_date, "month": month_of(line_date)}
    )


def get_pos_orders(sources: Sources, states: Sequence[str] = ()) -> DataFrame:
    """Return POS orders, optionally filtered to ``states``; ``doc`` is the receipt number."""
    orders = sources["pos_order"].selectExpr(
        "id AS order_id",
        "name AS doc",
        "state",
        "session_id",
        "create_date AS order_ts",
    )
    return orders.where(F.col("state").isin(*states)) if states else orders


def get_invoiced_orders(sources: Sources) -> DataFrame:
    """Return invoiced orders with a non-null timestamp, deriving ``business_date`` and ``month`` from it."""
    order_date = business_date("order_ts")
    orders = get_pos_orders(sources, [INVOICED]).where("order_ts IS NOT NULL")
    return orders.withColumns(
        {"business_date": order_date, "month": month_of(order_date)}
    )


def is_reported_state() -> Column:
    """Return whether the order's ``state`` counts as a sale in the line's ``country``."""
    return F.col("country").isin(*ANY_STATE_COUNTRIES) | (F.col("state") == INVOICED)


def get_session_stores(sources: Sources) -> DataFrame:
    """Return the ``store`` of each session that has a POS config name."""
    sessions = sources["pos_session"].where("config_name IS NOT NULL")
    return sessions.selectExpr("id AS session_id", "config_name AS store")


def get_product_categories(sources: Sources) -> DataFrame:
    """Return each product with its nullable ``category``."""
    return sources["product_product"].selectExpr(
        "id AS product_id", "categ_name AS category"
    )


def users(sources: Sources) -> DataFrame:
    """Return each user with their branches and their store labels for POS sales and sales orders."""
    return sources["res_users"].selectExpr(
        "id AS user_id",
        "name_large AS till_label",
        "bussiness_units AS order_label",
        "branches",
    )


def get_user_branches(sources: Sources) -> DataFrame:
    """Return one row per user and branch (nulls included), with ``listings`` occurrences out of ``list_size``."""
    exploded_branches = users(sources).selectExpr(
        "user_id",
        "size(branches) AS list_size",
        "explode(branches) AS branch",
        "1 AS listings",
    )
    return sum_by(exploded_branches, ["user_id", "list_size", "branch"], ["listings"])


def join_orders(
    lines: DataFrame, orders: DataFrame, sources: Sources, how: str = "inner"
) -> DataFrame:
    """Join unaggregated POS lines to ``orders`` on ``order_id``, salting hot keys."""
    return salted_join(
        lines,
        orders,
        ["order_id"],
        sources.hot_keys(LINE_ORDER_FK),
        "row_index",
        how,
        sources.tasks,
    )


def join_products(
    lines: DataFrame,
    products: DataFrame,
    sources: Sources,
    how: str = "inner",
    link: ForeignKey = LINE_PRODUCT_FK,
) -> DataFrame:
    """Join unaggregated lines to ``products`` on ``product_id``, salting the hot keys of foreign key ``link``."""
    return salted_join(
        lines,
        products,
        ["product_id"],
        sources.hot_keys(link),
        "row_index",
        how,
        sources.tasks,
    )


def join_users(
    lines: DataFrame,
    users_df: DataFrame,
    sources: Sources,
    link: ForeignKey = LINE_USER_FK,
) -> DataFrame:
    """Left-join unaggregated lines to ``users_df`` on ``user_id``, salting the hot keys of foreign key ``link``."""
    return salted_join(
        lines,
        users_df,
        ["user_id"],
        sources.hot_keys(link),
        "row_index",
        "left",
        sources.tasks,
    )


def join_stores(orders: DataFrame, sources: Sources, how: str = "inner") -> DataFrame:
    """Add the session's ``store`` to orders, or to any DataFrame with only a few rows per order."""
    hot_keys = sources.hot_keys(ORDER_SESSION_FK)
    return salted_join(
        orders,
        get_session_stores(sources),
        ["session_id"],
        hot_keys,
        "order_id",
        how,
        sources.tasks,
    )


def apply_product_rule(
    lines: DataFrame,
    sources: Sources,
    rule: ProductRule,
    link: ForeignKey = LINE_PRODUCT_FK,
) -> DataFrame:
    """Zero the units of non-merchandise lines, keeping their sales, and drop lines the rule excludes."""
    if rule == ProductRule():
        return lines
    products = get_product_categories(sources).where("category IS NOT NULL")
    product_flags = products.select(
        "product_id",
        is_non_merchandise("category", rule.non_merchandise).alias("non_merchandise"),
    )
    if rule.needs_category:
        lines = join_products(lines, product_flags, sources, "inner", link)
    else:
        lines = join_products(
            lines, product_flags.where("non_merchandise"), sources, "left", link
        )
    return lines.withColumn(
        "units", merchandise_units("units", "non_merchandise")
    ).drop("non_merchandise")


def prefilter_orders_by_lines(lines: DataFrame, sources: Sources) -> Sources:
    """Return sources with orders pruned to those referenced by ``lines``; some unreferenced orders may remain."""
    return sources.narrowed("pos_order", "id", lines.select("order_id"))


def sum_by_store(
    lines: DataFrame,
    sources: Sources,
    keys: Sequence[str] = (),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Sum lines by their ``country``, their order's ``store`` and ``keys``, dropping lines without a store.

    Rows are pre-aggregated before each join, first by order and then by session, so the order table is
    shuffled once and store names are joined last.
    """
    keys = ["country", *keys]
    orders = sum_by(lines, ["order_id", *keys], measures).join(
        get_pos_orders(sources), "order_id"
    )
    sessions = sum_by(orders, ["session_id", *keys], measures).join(
        get_session_stores(sources), "session_id"
    )
    return sum_by(sessions, ["store", *keys], measures)


def join_order_and_store(order_totals: DataFrame, sources: Sources) -> DataFrame:
    """Add the order columns and ``store`` to lines aggregated by order, dropping rows without a store."""
    return join_stores(order_totals.join(get_pos_orders(sources), "order_id"), sources)


def aggregate_store_receipts(
    lines: DataFrame, sources: Sources, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum dated lines by order, country, business date and ``keys``, and add ``doc`` and ``store``."""
    return join_order_and_store(
        sum_by(lines, ["order_id", "country", "business_date", *keys]), sources
    )


def store_days(sources: Sources) -> DataFrame:
    """Sum the measures by country, store and the line's business date, regardless of order state."""
    return sum_by_store(get_dated_lines(sources), sources, ["business_date"])


def aggregate_store_months(sources: Sources) -> DataFrame:
    """Sum the measures by country, store and the line's ``month``, regardless of order state."""
    return sum_by_store(get_dated_lines(sources), sources, ["month"])


def count_daily_store_orders(sources: Sources) -> DataFrame:
    """Count ``orders`` by country, store and the order's business date, regardless of state."""
    session_order_counts = (
        sources["pos_order"]
        .where("create_date IS NOT NULL")
        .groupBy(
            "session_id", "country", business_date("create_date").alias("business_date")
        )
        .agg(F.expr("count(*) AS orders"))
    )
    return sum_by(
        session_order_counts.join(get_session_stores(sources), "session_id"),
        STORE_DAY_KEYS,
        ["orders"],
    )
