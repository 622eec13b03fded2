"""Product rankings, ABC classification and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.facts.pos import (
    STORE_KEYS,
    get_dated_lines,
    join_orders,
    join_stores,
    get_pos_lines,
    get_pos_orders,
    get_product_categories,
)
from tillbook.functions.classify import is_non_merchandise
from tillbook.functions.columns import first_match
from tillbook.operators.components import connected_components
from tillbook.operators.cooccurrence import (
    Baskets,
    frequent_pairs,
    split_baskets_by_size,
)
from tillbook.operators.frames import sum_by, cast_to_schema
from tillbook.operators.ordering import with_running_total
from tillbook.rules import NON_MERCHANDISE
from tillbook.operators.skew import hot_keys, salted_join, salted_sum
from tillbook.sources.schemas import LINE_PRODUCT_FK
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint

# A product gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def top_products(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Return the ``top`` best-selling merchandise products per store and month.

    Spark also applies the rank limit before the window shuffle, so each task shuffles only a few rows
    per store and month.
    """
    sources = Sources(spark, source_dir).sized_for("pos_order_line", "pos_order")
    lines = join_orders(
        get_dated_lines(sources, indexed=True),
        join_stores(get_pos_orders(sources), sources),
        sources,
    )
    keys = ["product_id", *STORE_KEYS, "month"]
    hot_products = sources.hot_keys(LINE_PRODUCT_FK)
    sales = salted_sum(
        lines, keys, keys, hot_products, "row_index", sources.tasks
    ).repartition(sources.tasks, "product_id")
    merchandise = get_product_categories(sources).where(
        ~is_non_merchandise("category", *NON_MERCHANDISE.values())
    )
    rank_window = Window.partitionBy(*STORE_KEYS, "month").orderBy(
        F.desc("sales"), F.desc("units"), "product_id"
    )
    ranked = sales.join(merchandise, "product_id").withColumn(
        "sales_rank", F.row_number().over(rank_window)
    )
    return cast_to_schema(
        ranked.where(F.col("sales_rank") <= top),
        """country string, store string, month date, sales_rank int, product_id bigint, category string,
        sales decimal(18,2), units decimal(18,4)""",
    )


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify products with positive sales as A, B or C by cumulative share of their country's sales."""
    lines = get_pos_lines(Sources(spark, source_dir)).where("product_id IS NOT NULL")
    product_sales = sum_by(lines, ["country", "product_id"], ["sales"]).where(
        "sales > 0"
    )
    class_conditions = {
        name: F.expr(f"(running_total - sales) * 100 < group_total * {threshold}")
        for name, threshold in ABC_THRESHOLDS.items()
    }
    ranked = (
        with_running_total(
            product_sales, "country", [F.desc("sales"), "product_id"], "sales"
        )
        .withColumn("abc_class", first_match(class_conditions, otherwise="C"))
        .withColumnsRenamed(
            {"position": "sales_rank", "running_total": "cumulative_sales"}
        )
    )
    return cast_to_schema(
        ranked,
        """country string, product_id bigint, sales decimal(18,2), sales_rank bigint,
        cumulative_sales decimal(18,2), abc_class string""",
    )


def basket_pairs(
    spark: SparkSession, source_dir: str, min_together: int = 3
) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_together`` baskets, with their lift.

    A lift above 1 means that two products co-occur more often than expected if they were independent.
    """
    items = _get_basket_items(Sources(spark, source_dir))
    baskets = split_baskets_by_size(items)
    lift = (
        F.expr("double(together)")
        * baskets.total()
        / F.expr("double(baskets_a) * baskets_b")
    )
    return cast_to_schema(
        _count_product_pairs(items, min_together, baskets).withColumn("lift", lift),
        "product_a bigint, product_b bigint, together bigint, baskets_a bigint, baskets_b bigint, lift double",
    )


def product_affinity_groups(
    spark: SparkSession,
    source_dir: str,
    min_together: int = 3,
    min_overlap_percent: int = 2,
) -> DataFrame:
    """Group products into the connected components of the co-purchase graph.

    Two products are linked if they co-occur in at least ``min_together`` baskets and the Jaccard similarity
    of their baskets is at least ``min_overlap_percent`` percent. The similarity threshold prevents very
    common items, such as carrier bags, from connecting all products.
    """
    pairs = _count_product_pairs(
        _get_basket_items(Sources(spark, source_dir)), min_together
    )
    jaccard_filter = (
        f"together * 100 >= (baskets_a + baskets_b - together) * {min_overlap_percent}"
    )
    edges = checkpoint(pairs.where(jaccard_filter).select("product_a", "product_b"))
    endpoints = edges.selectExpr(
        "explode(array(product_a, product_b)) AS node", "1 AS links"
    )
    nodes = connected_components(edges, "product_a", "product_b").join(
        sum_by(endpoints, ["node"], ["links"]), "node"
    )
    nodes = checkpoint(nodes)
    group_sizes = nodes.groupBy("component").agg(F.expr("count(*) AS group_size"))
    nodes_with_size = salted_join(
        nodes,
        group_sizes,
        ["component"],
        hot_keys(nodes, "component")["component"],
        "node",
    )
    return nodes_with_size.selectExpr(
        "node AS product_id", "links", "component AS group_id", "group_size"
    )


def _get_basket_items(sources: Sources) -> DataFrame:
    """Return the distinct products sold in each order, excluding refunds and zero-quantity lines."""
    lines = get_pos_lines(sources).where(
        "units > 0 AND order_id IS NOT NULL AND product_id IS NOT NULL"
    )
    return checkpoint(
        lines.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )


def _count_product_pairs(
    items: DataFrame, min_together: int, baskets: Baskets | None = None
) -> DataFrame:
    support = items.groupBy("item").count()
    pairs = checkpoint(
        frequent_pairs(items, min_together, baskets=baskets).toDF(
            "product_a", "product_b", "together"
        )
    )
    hot_keys_a, hot_keys_b = hot_keys(pairs, "product_a", "product_b").values()
    pairs = salted_join(
        pairs,
        support.toDF("product_a", "baskets_a"),
        ["product_a"],
        hot_keys_a,
        "product_b",
    )
    return salted_join(
        pairs,
        support.toDF("product_b", "baskets_b"),
        ["product_b"],
        hot_keys_b,
        "product_a",
    )
