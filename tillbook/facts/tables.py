"""Jobs that write the sales fact tables for other teams to query."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.flat import get_flat_sales
from tillbook.facts.journal import get_journal_revenue_lines
from tillbook.facts.ledger import (
    get_document_lines,
    get_revenue_lines,
    with_centre_store,
)
from tillbook.facts.orders import confirmed_order_lines
from tillbook.facts.pos import (
    get_indexed_lines,
    is_reported_state,
    join_orders,
    join_products,
    join_stores,
    join_users,
    get_pos_lines,
    get_pos_orders,
    get_product_categories,
    users,
)
from tillbook.functions.classify import (
    is_non_merchandise,
    merchandise_units,
    section_of,
)
from tillbook.functions.columns import ColumnOrName, any_of, column, map_lookup
from tillbook.functions.dates import business_date, business_month, month_of
from tillbook.operators.controls import ControlTotalError, check_control_totals
from tillbook.operators.frames import (
    MEASURES,
    union_by_name,
    sum_by,
    sum_with_invoices,
    cast_to_schema,
)
from tillbook.operators.key_ranges import key_range_filter
from tillbook.rules import (
    CREDIT_NOTE,
    INVOICE,
    LEDGERS,
    MANUAL_JOURNAL,
    NON_MERCHANDISE,
    ORDER_CLOCK_COUNTRIES,
    TILL_NON_MERCHANDISE,
)
from tillbook.sources.lookups import get_unique_store_names
from tillbook.sources.schemas import SALE_ORDER_USER_FK, SALE_PRODUCT_FK
from tillbook.sources.sinks import (
    NULL_PARTITION,
    list_partition_values,
    partition_writer,
    read_table,
    rebalance,
    replace_partitions,
    write_table,
)
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint, resolve_output_folder

_LEDGER_KINDS = {
    INVOICE: "invoice",
    CREDIT_NOTE: "credit_note",
    MANUAL_JOURNAL: "manual",
}


def pos_sales_fact(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Write every POS line with its store, receipt, category and business date, partitioned by country and month.

    No line is dropped or duplicated: an unmatched foreign key yields nulls. The job fails before overwriting anything
    if the line count or total amount differs from the source. With ``first`` or ``last``, only the months in that
    inclusive range are reloaded and all other partitions are left untouched. A reload also fails before overwriting
    anything if an existing partition in the range no longer has any lines; only a full load can drop that partition.
    """
    sources = Sources(spark, source_dir)
    is_reload = first is not None or last is not None
    month_range = (first or date.min).replace(day=1), last or date.max

    def in_month_range(timestamp_col: str) -> Column:
        return business_month(timestamp_col).between(*month_range)

    if is_reload:
        order_id_filter = key_range_filter(
            "order_id",
            sources["pos_order"].where(in_month_range("create_date")).select("id"),
        )
        line_filter = _select_by_country_time_basis(
            order_id_filter, in_month_range("create_date")
        )
        sources = sources.where("pos_order_line", line_filter).sliced(
            "pos_order_line", ["loaded_at"]
        )
        sources = sources.where("pos_order", sources.joins_to("pos_order_line")).sliced(
            "pos_order", ["loaded_at"]
        )
    fact = build_enriched_pos_lines(sources)
    schema = """line_id bigint, country string, user_id bigint, doc string, state string, store string,
        category string, event_ts timestamp_ntz, business_date date, amount decimal(18,2),
        units decimal(18,4), merchandise_units decimal(18,4), month date"""
    fact = checkpoint(
        cast_to_schema(
            fact.withColumns(
                {"amount": F.col("sales"), "month": month_of("business_date")}
            ),
            schema,
        )
    )
    check_control_totals(
        "pos_sales_fact",
        get_pos_lines(sources).selectExpr("sales AS amount", "line_count"),
        fact.selectExpr("amount", "1 AS line_count"),
    )
    path = f"{resolve_output_folder(spark, output_dir)}/pos_sales_fact"
    partition_cols = ["country", "month"]
    if not is_reload:
        return write_table(fact, path, partition_cols).drop("month")
    reload_df = fact.where(in_month_range("event_ts"))
    _check_no_stale_partitions(reload_df, path, *month_range)
    partition_writer(rebalance(reload_df, partition_cols), partition_cols).parquet(path)
    return read_table(spark, path, schema).drop("month")


def _check_no_stale_partitions(
    reload_df: DataFrame, path: str, start_date: date, end_date: date
) -> None:
    """Raise if an existing partition in the range gets no rows, as dynamic partition overwrite would leave it stale."""
    spark = reload_df.sparkSession
    existing_partitions = {
        (country, month)
        for country in list_partition_values(spark, path, "country")
        for month in list_partition_values(spark, f"{path}/country={country}", "month")
        if str(start_date) <= month <= str(end_date)
    }
    incoming_partitions = reload_df.select("country", "month").distinct().collect()
    if stale_partitions := existing_partitions - {
        (country or NULL_PARTITION, str(month))
        for country, month in incoming_partitions
    }:
        raise ControlTotalError(
            f"pos_sales_fact holds months that its source no longer has: {sorted(stale_partitions)}"
        )


def build_enriched_pos_lines(sources: Sources) -> DataFrame:
    """Enrich every POS line with its order, store and category, applying its country's date and unit rules."""
    event_ts = _select_by_country_time_basis("order_ts", "line_ts")
    non_merchandise = any_of(
        (F.col("country") == country) & is_non_merchandise("category", categories)
        for country, categories in TILL_NON_MERCHANDISE.items()
    )
    categorised_lines = join_products(
        get_indexed_lines(sources), get_product_categories(sources), sources, "left"
    )
    orders = join_stores(get_pos_orders(sources), sources, "left")
    return join_orders(categorised_lines, orders, sources, "left").withColumns(
        {
            "event_ts": event_ts,
            "business_date": business_date(event_ts),
            "merchandise_units": merchandise_units("units", non_merchandise),
        }
    )


def order_sales_fact(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the categorised lines of Guatemala's confirmed sales orders in local currency, partitioned by month.

    A USD line whose order has no valid exchange rate gets a null amount and is flagged as ``unconverted``.
    """
    sources = Sources(spark, source_dir)
    store = F.upper("order_label")
    non_merchandise = is_non_merchandise("category", NON_MERCHANDISE["gt_orders"])
    products = get_product_categories(sources).where("category IS NOT NULL")
    lines = join_products(
        confirmed_order_lines(sources), products, sources, link=SALE_PRODUCT_FK
    )
    fact = join_users(lines, users(sources), sources, SALE_ORDER_USER_FK).withColumns(
        {
            "business_date": business_date("event_ts"),
            "store": store,
            "section": section_of(store),
            "unconverted": F.isnull("sales"),
            "units": merchandise_units("units", non_merchandise),
        }
    )
    return _write_partitioned_by_month(
        fact,
        """line_id bigint, order_id bigint, user_id bigint, business_date date, store string, section string,
        category string, amount decimal(24,6), unconverted boolean, units decimal(18,4)""",
        f"{resolve_output_folder(spark, output_dir)}/order_sales_fact",
    )


def ledger_sales_fact(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    country: str = "CR",
) -> DataFrame:
    """Write a country's signed invoice, credit note and manual journal lines with their store, partitioned by month."""
    sources = Sources(spark, source_dir)
    rules = LEDGERS[country]
    lines = get_revenue_lines(
        sources["ledger_document"], sources["journal_entry"], {country: rules}
    )
    fact = with_centre_store(
        lines, get_unique_store_names(sources, country, rules.code_column), rules
    )
    return _write_partitioned_by_month(
        fact.withColumn("kind", map_lookup("doc_type", _LEDGER_KINDS)),
        """kind string, doc_id bigint, line_pos int, business_date date, centre string, store string,
        amount decimal(18,2), units decimal(18,4)""",
        f"{resolve_output_folder(spark, output_dir)}/ledger_sales_fact_{country.lower()}",
    )


def journal_sales_fact(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    country: str = "PA",
) -> DataFrame:
    """Write a country's revenue as posted in the journal, one row per entry and line, partitioned by month.

    A document posted twice appears under both entries, and unposted documents are excluded.
    """
    return _write_partitioned_by_month(
        get_journal_revenue_lines(
            Sources(spark, source_dir), country, LEDGERS[country]
        ),
        """trans_id bigint, line_pos int, trans_type string, business_date date, account string,
        centre string, discount_share decimal(24,6), amount decimal(24,6), units decimal(18,4)""",
        f"{resolve_output_folder(spark, output_dir)}/journal_sales_fact_{country.lower()}",
    )


def group_daily_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    countries: Sequence[str] = (),
) -> DataFrame:
    """Write daily sales per store key for all nine countries as one table, partitioned by country.

    If ``countries`` is given, only those partitions are overwritten.
    """
    lines = build_unified_sales_lines(Sources(spark, source_dir))
    if countries:
        lines = lines.where(F.col("country").isin(*countries))
    daily_sales = sum_with_invoices(
        lines, ["country", "model", "store_key", "business_date"]
    )
    output_df = cast_to_schema(
        daily_sales.withColumnRenamed("invoices", "doc_count"),
        """country string, model string, store_key string, business_date date, sales decimal(18,2),
        units decimal(18,4), line_count bigint, doc_count bigint""",
    )
    path = f"{resolve_output_folder(spark, output_dir)}/group_daily_sales"
    if not countries:
        return write_table(output_df, path, ["country"])
    replace_partitions(output_df, path, "country", countries)
    return read_table(spark, path, output_df.schema)


def build_unified_sales_lines(sources: Sources) -> DataFrame:
    """Union the dated sales of all four source models into a common schema; ``model`` identifies the source."""
    pos_lines = get_pos_lines(sources).withColumn("line_date", business_date("line_ts"))
    receipts = sum_by(pos_lines, ["order_id", "country", "line_date"]).join(
        get_pos_orders(sources), "order_id"
    )
    pos_sales = (
        join_stores(receipts, sources, "left")
        .where(is_reported_state())
        .withColumn(
            "business_date",
            _select_by_country_time_basis(business_date("order_ts"), "line_date"),
        )
        .selectExpr("*", "'pos' AS model", "store AS store_key")
    )
    ledger_sales = get_document_lines(sources["ledger_document"]).selectExpr(
        "*",
        "'ledger' AS model",
        "centre AS store_key",
        "concat(doc_type, '/', doc_id) AS doc",
    )
    columns = ["country", "model", "store_key", "business_date", "doc", *MEASURES]
    lines = union_by_name(
        df.selectExpr(*columns)
        for df in (pos_sales, ledger_sales, get_flat_sales(sources))
    )
    return lines.where("business_date IS NOT NULL")


def _select_by_country_time_basis(
    order_col: ColumnOrName, line_col: ColumnOrName
) -> Column:
    return F.when(
        F.col("country").isin(*ORDER_CLOCK_COUNTRIES), column(order_col)
    ).otherwise(column(line_col))


def _write_partitioned_by_month(
    lines: DataFrame, schema: str, path: str, parent_partition_cols: Sequence[str] = ()
) -> DataFrame:
    fact = cast_to_schema(lines.withColumnRenamed("sales", "amount"), schema)
    fact_with_month = fact.withColumn("month", month_of("business_date"))
    return write_table(fact_with_month, path, [*parent_partition_cols, "month"]).drop(
        "month"
    )
