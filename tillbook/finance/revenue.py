"""Net revenue breakdowns: discounts, credit notes, manual journals and the non-store channel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.facts.ledger import (
    get_document_lines,
    equal_discount_share,
    get_revenue_lines,
    with_centre_store,
)
from tillbook.facts.pos import get_invoiced_orders, get_pos_lines, users
from tillbook.functions.classify import is_revenue_account, seller_store
from tillbook.functions.columns import first_match
from tillbook.functions.dates import month_of
from tillbook.functions.numbers import percent, safe_divide, sum_amounts
from tillbook.operators.frames import union_by_name, sum_by, cast_to_schema
from tillbook.rules import CHANNEL, CREDIT_NOTE, INVOICE, LEDGERS, MANUAL_JOURNAL
from tillbook.sources.lookups import get_unique_store_names
from tillbook.sources.tables import Sources


def header_discount_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each header discount to its document's lines, both equally (as in the reports) and pro rata by value.

    Value shares sum exactly to the discount because the rounding remainder goes to the largest line (the first
    on ties). ``deducted`` flags the lines whose share reduces revenue. Lines are nested in their document, so
    no shuffle is needed.
    """
    shares = F.transform(
        "values",
        lambda value: F.coalesce(
            safe_divide(F.col("disc_sum") * value, "document_value"), F.lit(0)
        ),
    )
    lines = (
        Sources(spark, source_dir)["ledger_document"]
        .where("disc_sum <> 0")
        .withColumn(
            "values",
            F.expr("transform(doc_lines.line_total, total -> coalesce(total, 0))"),
        )
        .withColumn("document_value", sum_amounts("values"))
        .withColumn("shares", shares)
        .withColumns(
            {
                "equal_share": equal_discount_share(),
                "remainder": F.col("disc_sum") - sum_amounts("shares"),
                "largest_pos": F.array_position("values", F.array_max("values")) - 1,
                "accounts": F.col("doc_lines.acct_code"),
            }
        )
        .selectExpr("*", "posexplode(arrays_zip(accounts, shares)) AS (line_pos, line)")
        .withColumns(
            {
                "value_share": F.expr(
                    "line.shares + if(line_pos = largest_pos, remainder, 0)"
                ),
                "deducted": F.coalesce(
                    is_revenue_account("line.accounts"), F.lit(False)
                ),
            }
        )
    )
    return cast_to_schema(
        lines,
        """country string, obj_type string, doc_entry bigint, line_pos int, equal_share decimal(24,6),
        value_share decimal(18,2), deducted boolean""",
    )


def net_revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down monthly net revenue per profit centre: gross, less discounts and credit notes, plus journals."""
    sources = Sources(spark, source_dir)
    bridge = (
        get_revenue_lines(sources["ledger_document"], sources["journal_entry"])
        .where("business_date IS NOT NULL")
        .groupBy("country", "centre", month_of("business_date").alias("month"))
        .agg(
            F.expr(f"sum(if(doc_type = '{INVOICE}', gross, 0)) AS gross"),
            F.expr(f"sum(if(doc_type = '{INVOICE}', sales, 0)) AS invoiced"),
            F.expr(f"-sum(if(doc_type = '{CREDIT_NOTE}', sales, 0)) AS credit_notes"),
            F.expr(f"sum(if(doc_type = '{MANUAL_JOURNAL}', sales, 0)) AS manual"),
            F.expr("sum(sales) AS net_revenue"),
        )
        .withColumns(
            {
                "discounts": F.expr("gross - invoiced"),
                "return_rate": percent("credit_notes", "invoiced"),
            }
        )
    )
    return cast_to_schema(
        bridge,
        """country string, centre string, month date, gross decimal(18,2), discounts decimal(18,2),
        credit_notes decimal(18,2), manual decimal(18,2), net_revenue decimal(18,2),
        return_rate decimal(18,2)""",
    )


def channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each ``route``'s share of monthly sales in Costa Rica, Panama and Guatemala.

    The route is ``store``, ``channel`` (explicitly assigned) or ``unnamed`` (no name found in the lookup).
    The ledger reports silently count ``unnamed`` sales as channel.
    """
    sources = Sources(spark, source_dir)
    country_dfs = []
    for country, rules in LEDGERS.items():
        lines = get_document_lines(sources["ledger_document"], {country: rules}).where(
            "business_date IS NOT NULL"
        )
        centres = sum_by(
            lines, ["country", month_of("business_date").alias("month"), "centre"]
        )
        country_dfs.append(
            with_centre_store(
                centres,
                get_unique_store_names(sources, country, rules.code_column),
                rules,
            )
        )

    receipts = sum_by(
        get_pos_lines(sources).where("country = 'GT'"),
        ["order_id", "country", "user_id"],
    )
    sellers = sum_by(
        receipts.join(get_invoiced_orders(sources), "order_id"),
        ["country", "month", "user_id"],
    )
    route = first_match(
        {
            "channel": seller_store("till_label") == CHANNEL,
            "unnamed": F.isnull("till_label"),
        },
        otherwise="store",
    )
    country_dfs.append(
        sellers.join(users(sources), "user_id", "left").withColumn("route", route)
    )

    key_cols = ["country", "month", "route"]
    measures = ["sales", "line_count"]
    mix = sum_by(
        union_by_name(df.selectExpr(*key_cols, *measures) for df in country_dfs),
        key_cols,
        measures,
    ).withColumn(
        "country_sales", F.sum("sales").over(Window.partitionBy("country", "month"))
    )
    return cast_to_schema(
        mix.withColumn("share", percent("sales", "country_sales")),
        "country string, month date, route string, line_count bigint, sales decimal(18,2), share decimal(18,2)",
    )
