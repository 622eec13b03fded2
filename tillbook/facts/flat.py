"""Sales lines from the two flat-table sources: Peru's invoice lines and Venezuela's transaction log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.rules import SALE_CONCEPT
from tillbook.sources.tables import Sources


def normalize_invoice_lines(flat_invoices: DataFrame) -> DataFrame:
    """Map batch or streaming ``flat_invoice`` rows to the sales line schema. ``store`` is the display name."""
    return flat_invoices.selectExpr(
        "'PE' AS country",
        "store_name AS store_key",
        "store_departament AS store",
        "number AS doc",
        "document_date AS business_date",
        "loaded_at",
        "coalesce(total_price, 0) AS sales",
        "coalesce(total_quantity, 0) AS units",
        "1 AS line_count",
    )


def get_sale_movements(sources: Sources) -> DataFrame:
    """Return the sales in the transaction log as sales lines. ``store_key`` is the location code."""
    return (
        sources["branch_movement"]
        .where(F.col("c_concepto") == SALE_CONCEPT)
        .selectExpr(
            "'VE' AS country",
            "c_localidad AS store_key",
            "id AS doc",
            "f_fecha AS business_date",
            "loaded_at",
            "coalesce(total, 0) AS sales",
            "coalesce(cantidad, 0) AS units",
            "1 AS line_count",
        )
    )


def get_flat_sales(sources: Sources) -> DataFrame:
    """Union both sources' sales lines, dropping null business dates. ``country`` and ``model`` identify the source."""
    invoices = (
        normalize_invoice_lines(sources["flat_invoice"])
        .drop("store")
        .withColumn("model", F.lit("flat"))
    )
    movements = get_sale_movements(sources).withColumns(
        {"doc": F.expr("string(doc)"), "model": F.lit("log")}
    )
    return invoices.unionByName(movements).where("business_date IS NOT NULL")
