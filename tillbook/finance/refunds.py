"""Match POS refunds to the sales they reverse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.pos import (
    get_indexed_lines,
    is_reported_state,
    join_orders,
    join_stores,
    get_pos_orders,
)
from tillbook.functions.dates import business_date
from tillbook.functions.numbers import safe_divide
from tillbook.operators.allocation import allocate_lifo
from tillbook.operators.frames import cast_to_schema
from tillbook.sources.tables import Sources

# Quantities have four decimal places and are scaled by this factor so they can be allocated as integers.
_QUANTITY_SCALE = 10_000


def refund_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each POS refund to earlier sales of the same product and store, in LIFO order.

    Refunds do not reference a receipt, so each consumes the remaining quantity of earlier sales, with no lookback
    limit. This attributes the refund to the original sale dates. The result has one row per matched refund and sale,
    with a prorated refund amount, plus a row with a null sale for any unmatched quantity. Later sales never match.

    Only lines with a timestamp, product, store and an order state that the country reports are included. Lines are
    deduplicated, and timestamp ties are broken by line ID.
    """
    sources = Sources(spark, source_dir).sized_for("pos_order_line", "pos_order")
    lines = get_indexed_lines(sources).where(
        "line_ts IS NOT NULL AND product_id IS NOT NULL AND units <> 0"
    )
    lines = join_orders(
        lines, join_stores(get_pos_orders(sources), sources), sources
    ).where(is_reported_state())
    key_cols = ["country", "store", "product_id"]
    line_cols = ["line_ts", "line_id", "units", "sales"]
    movements = (
        lines.select(*key_cols, *line_cols)
        .distinct()
        .withColumn("parts", F.expr(f"bigint(units * {_QUANTITY_SCALE})"))
    )
    matches = allocate_lifo(movements, key_cols, line_cols, "parts", sources.tasks)

    units = F.expr(
        f"CAST(CAST(quantity AS decimal(19)) / {_QUANTITY_SCALE} AS decimal(18,4))"
    )
    output_cols = {
        "refund_id": F.col("demand.line_id"),
        "sale_id": F.col("supply.line_id"),
        "refund_date": business_date("demand.line_ts"),
        "sale_date": business_date("supply.line_ts"),
        "units": units,
        "amount": safe_divide(F.col("demand.sales") * units, -F.col("demand.units")),
    }
    return cast_to_schema(
        matches.withColumns(output_cols),
        """refund_id bigint, sale_id bigint, country string, store string, product_id bigint, refund_date date,
        sale_date date, units decimal(18,4), amount decimal(18,2)""",
    )
