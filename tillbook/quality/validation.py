"""Data quality checks on the source tables, intended to run before any report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from tillbook.facts.ledger import DOCUMENT_TYPES
from tillbook.facts.pos import join_stores, get_pos_orders
from tillbook.functions.dates import business_month, month_of
from tillbook.operators.controls import check_control_totals
from tillbook.operators.frames import union_by_name, sum_by, cast_to_schema
from tillbook.operators.literals import literal_table
from tillbook.operators.skew import salted_join
from tillbook.sources.schemas import (
    ENTRY_DOCUMENT_FK,
    LINE_ORDER_FK,
    LINE_PRODUCT_FK,
    LINE_USER_FK,
    ORDER_SESSION_FK,
    SALE_LINE_USER_FK,
    SALE_ORDER_USER_FK,
    SALE_PRODUCT_FK,
    SCHEMAS,
)
from tillbook.sources.sinks import write_table
from tillbook.sources.tables import Sources
from tillbook.storage import resolve_output_folder

# Foreign keys that reference the parent table's ``id`` column.
FOREIGN_KEYS = (
    LINE_ORDER_FK,
    ORDER_SESSION_FK,
    LINE_PRODUCT_FK,
    SALE_PRODUCT_FK,
    LINE_USER_FK,
    SALE_ORDER_USER_FK,
    SALE_LINE_USER_FK,
)


def source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every source against its declared schema, then profile each column in one pass per table.

    A missing or mistyped column raises ``SchemaError``. The profile counts nulls, blanks (empty or
    space-only strings and empty arrays) and negative numbers, and includes min and max dates.
    """
    sources = Sources(spark, source_dir)
    profiles = union_by_name(
        sources[table]
        .selectExpr(
            f"array({', '.join(_column_profile_sql(field) for field in schema)}) AS profile"
        )
        .selectExpr(f"'{table}' AS table_name", "inline(profile)")
        for table, schema in SCHEMAS.items()
    )
    return cast_to_schema(
        profiles,
        """table_name string, column_name string, row_count bigint, null_count bigint, blank_count bigint,
        negative_count bigint, first_date date, last_date date""",
    )


def _column_profile_sql(field: StructField) -> str:
    name, data_type = field.name, field.dataType
    blank_count = "0L"
    negative_count = "0L"
    min_date = "NULL"
    max_date = "NULL"
    if isinstance(data_type, StringType):
        blank_count = f"count_if(trim({name}) = '')"
    elif isinstance(data_type, ArrayType):
        blank_count = f"count_if(array_size({name}) = 0)"
    elif isinstance(data_type, NumericType):
        negative_count = f"count_if({name} < 0)"
    elif isinstance(data_type, DateType | TimestampNTZType):
        min_date = f"min({name})"
        max_date = f"max({name})"
    return f"""struct(
        '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        {blank_count} AS blank_count, {negative_count} AS negative_count,
        date({min_date}) AS first_date, date({max_date}) AS last_date
    )"""


def pos_line_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate POS lines, write them to ``clean`` or ``quarantine`` partitions, and return the quarantined rows.

    ``reasons`` lists all of a line's failed checks and ``copies`` counts its occurrences in the source. The
    job fails if the total output row count differs from the number of distinct source ids.
    """
    sources = Sources(spark, source_dir)
    source_df = sources["pos_order_line"]
    failure_conditions = {
        "no_date": "create_date IS NULL",
        "no_number": "qty IS NULL OR price_subtotal IS NULL",
        "no_order": "has_store IS NULL",
        "no_store": "NOT has_store",
        "no_product": "known_product IS NULL",
        "no_user": "known_user IS NULL",
    }
    orders = join_stores(get_pos_orders(sources), sources, "left")
    lookups = {
        LINE_USER_FK: sources["res_users"].selectExpr(
            "id AS create_uid", "true AS known_user"
        ),
        LINE_PRODUCT_FK: sources["product_product"].selectExpr(
            "id AS product_id", "true AS known_product"
        ),
        LINE_ORDER_FK: orders.selectExpr("order_id", "store IS NOT NULL AS has_store"),
    }
    lines = source_df.groupBy(*source_df.columns).agg(F.expr("count(*) AS copies"))
    for fk, lookup in lookups.items():
        lines = salted_join(
            lines, lookup, [fk.column], sources.hot_keys(fk), "id", "left"
        )
    reasons = F.concat_ws(
        ",",
        *(
            F.when(F.expr(condition), reason)
            for reason, condition in failure_conditions.items()
        ),
    )
    validated_df = lines.withColumn("reasons", reasons).selectExpr(
        *source_df.columns,
        "copies",
        "reasons",
        "if(reasons = '', 'clean', 'quarantine') AS result",
    )
    path = f"{resolve_output_folder(spark, output_dir)}/checked_pos_lines"
    output_df = write_table(validated_df, path, ["result", "country"])
    check_control_totals(
        "checked_pos_lines",
        source_df.selectExpr("count(DISTINCT id) AS line_count"),
        output_df.selectExpr("count(*) AS line_count"),
    )
    return output_df.where("result = 'quarantine'").select(
        "id", "country", "price_subtotal", "reasons", "copies"
    )


def reference_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null keys, orphaned keys and unreferenced parent rows for each foreign key the reports use.

    Child and parent rows of all foreign keys are counted per key in a single aggregation. This avoids a
    skewed join: partial aggregation reduces a hot key to one row per task.
    """
    sources = Sources(spark, source_dir)

    def select_keys(
        fk_index: int, df: DataFrame, key: str, child_flag: int, scope: str = "NULL"
    ) -> DataFrame:
        return df.selectExpr(
            f"{fk_index} AS link_no",
            f"CAST({scope} AS ARRAY<STRING>) AS scope",
            f"{key} AS key",
            f"{child_flag} AS children",
            f"{1 - child_flag} AS parents",
        )

    key_dfs = []
    for index, fk in enumerate(FOREIGN_KEYS):
        key_dfs += [
            select_keys(index, sources[fk.table], fk.column, 1),
            select_keys(index, sources[fk.target], "id", 0),
        ]
    # Document numbers are unique only within a country and document type.
    postings = sources["journal_entry"].where(F.col("trans_type").isin(*DOCUMENT_TYPES))
    key_dfs += [
        select_keys(
            len(FOREIGN_KEYS), postings, "created_by", 1, "array(country, trans_type)"
        ),
        select_keys(
            len(FOREIGN_KEYS),
            sources["ledger_document"],
            "doc_entry",
            0,
            "array(country, obj_type)",
        ),
    ]
    counts = (
        sum_by(
            union_by_name(key_dfs), ["link_no", "scope", "key"], ["children", "parents"]
        )
        .groupBy("link_no")
        .agg(
            F.expr("sum(children) AS child_rows"),
            F.expr("sum(children) FILTER (WHERE key IS NULL) AS null_rows"),
            F.expr(
                "sum(children) FILTER (WHERE key IS NOT NULL AND parents = 0) AS dangling_rows"
            ),
            F.expr("count_if(key IS NOT NULL AND parents = 0) AS dangling_keys"),
            F.expr("sum(parents) FILTER (WHERE children = 0) AS unused_parents"),
        )
    )
    fk_names = [f"{fk.table}.{fk.column}" for fk in (*FOREIGN_KEYS, ENTRY_DOCUMENT_FK)]
    fk_df = literal_table(spark, enumerate(fk_names), "link_no int, link string")
    return fk_df.join(counts, "link_no", "left").drop("link_no").fillna(0)


def repeated_rows_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much duplicate rows inflate sales per source, country and month; reports do not deduplicate."""
    sources = Sources(spark, source_dir)

    def count_occurrences(
        table: str, dedup_keys: list[str], country: Column, month: Column, amount: str
    ) -> DataFrame:
        return (
            sources[table]
            .withColumns(
                {"country": country, "month": month, "amount": F.zeroifnull(amount)}
            )
            .groupBy("country", "month", "amount", *dedup_keys)
            .agg(F.expr("count(*) AS copies"))
            .selectExpr(
                f"'{table}' AS table_name", "country", "month", "amount", "copies"
            )
        )

    invoice_columns = SCHEMAS["flat_invoice"].names
    movement_columns = SCHEMAS["branch_movement"].names
    count_dfs = [
        # POS lines with the same id are exact duplicates, so the id is sufficient as the deduplication key.
        count_occurrences(
            "pos_order_line",
            ["id"],
            F.col("country"),
            business_month("create_date"),
            "price_subtotal",
        ),
        count_occurrences(
            "flat_invoice",
            invoice_columns,
            F.lit("PE"),
            month_of("document_date"),
            "total_price",
        ),
        count_occurrences(
            "branch_movement",
            movement_columns,
            F.lit("VE"),
            month_of("f_fecha"),
            "total",
        ),
    ]
    audit_df = (
        union_by_name(count_dfs)
        .groupBy("table_name", "country", "month")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(amount * copies) AS amount"),
            F.expr("sum(copies - 1) AS surplus_rows"),
            F.expr("sum(amount * (copies - 1)) AS surplus_amount"),
            F.expr("max(copies) AS max_copies"),
        )
    )
    return cast_to_schema(
        audit_df,
        """table_name string, country string, month date, row_count bigint, amount decimal(18,2),
        surplus_rows bigint, surplus_amount decimal(18,2), max_copies bigint""",
    )
