"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows
with the logarithm of a component's size rather than with its diameter, and the number of edges
never grows. Each step is a per-node minimum followed by a join that salts high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.skew import salted_join_by_count
from tillbook.storage import checkpoint


def connected_components(links_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return every ``node`` linked to another node, with the minimum node ID in its component as ``component``."""
    edges_df = links_df.selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    edges_df = checkpoint(edges_df.where("high <> low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(checkpoint(_large_star(edges_df))))
    roots_df = edges_df.selectExpr("low AS node", "low AS component").distinct()
    return edges_df.selectExpr("high AS node", "low AS component").unionByName(roots_df)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    endpoints_df = edges_df.selectExpr("stack(2, high, low, low, low) AS (low, least)")
    min_neighbour_df = endpoints_df.groupBy("low").agg(
        F.expr("min(least) AS least"), F.expr("count(*) AS links")
    )
    return salted_join_by_count(
        edges_df, min_neighbour_df, "low", "links", spread_by="high"
    ).selectExpr("high", "least AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbour_df = edges_df.groupBy("high").agg(
        F.expr("min(low) AS least"), F.expr("count(*) AS links")
    )
    joined_df = salted_join_by_count(
        edges_df, min_neighbour_df, "high", "links", spread_by="low"
    )
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has no other edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, points)"
    )
    node_status_df = endpoints_df.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return node_status_df.where("unsettled").isEmpty()
