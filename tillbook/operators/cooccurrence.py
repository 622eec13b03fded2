"""Exact co-occurrence counts for frequent item pairs, without self-joining the largest baskets.

A basket of n items generates about n^2/2 pairs, so a single outlier order could dominate the job. However,
a pair that shares k baskets must share one that is not among either item's k - 1 largest (the prefix filter
of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). Each item's largest
baskets are therefore deferred: candidate pairs are generated from the rest, and the deferred baskets are
looked up only for those candidates. No basket is truncated or skipped, and large ones are processed in blocks.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.skew import hot_keys, salted_join, shuffle_partitions
from tillbook.storage import checkpoint

# Baskets up to this size are paired directly; larger ones are deferred or split into blocks of this size.
BLOCK_SIZE = 64


class Baskets(NamedTuple):
    """Baskets split by size: a sorted ``items`` array per small one, ``basket``/``item``/``size`` rows for the rest."""

    small: DataFrame
    large: DataFrame
    hot_baskets: list
    hot_items: list

    def total(self) -> int:
        """Return the total number of baskets."""
        return self.small.count() + self.large.select("basket").distinct().count()


def split_baskets_by_size(items_df: DataFrame, block_size: int = BLOCK_SIZE) -> Baskets:
    """Split distinct, non-null (``basket``, ``item``) rows into small and large baskets, and checkpoint both.

    Both come from one shuffle and sort. Hot baskets bypass that step to avoid skew and are treated as large.
    """
    hot_baskets, hot_items = hot_keys(items_df, "basket", "item").values()
    is_hot = F.col("basket").isin(hot_baskets)
    is_large = F.col("size") > block_size
    basket_window = Window.partitionBy("basket")
    # Collapse each small basket to one row with an item array. Large baskets keep all rows, with an empty array.
    baskets_df = checkpoint(
        items_df.where(~is_hot)
        .withColumn("size", F.count("*").over(basket_window))
        .withColumn(
            "items",
            F.collect_list(F.when(~is_large, F.col("item"))).over(basket_window),
        )
        .where(is_large | (F.col("item") == F.array_min("items")))
    )
    hot_df = items_df.where(is_hot)
    hot_sizes_df = F.broadcast(hot_df.groupBy("basket").agg(F.expr("count(*) AS size")))
    small_df = baskets_df.where(~is_large).selectExpr("sort_array(items) AS items")
    large_df = checkpoint(
        baskets_df.where(is_large)
        .drop("items")
        .unionByName(hot_df.join(hot_sizes_df, "basket"))
    )
    return Baskets(small_df, large_df, hot_baskets, hot_items)


def frequent_pairs(
    items_df: DataFrame,
    min_support: int,
    block_size: int = BLOCK_SIZE,
    baskets: Baskets | None = None,
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets, with their counts.

    ``items_df`` must contain distinct, non-null (``basket``, ``item``) rows and is scanned several times. Pass
    ``baskets`` to reuse an existing result of ``split_baskets_by_size``.
    """
    small_df, large_df, hot_baskets, hot_items = baskets or split_baskets_by_size(
        items_df, block_size
    )
    if large_df.isEmpty():
        return _count_pairs(_pairs_in_small_baskets(small_df)).where(
            F.col("together") >= min_support
        )

    size_desc_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    deferred_df = checkpoint(
        large_df.withColumn("place", F.row_number().over(size_desc_window))
        .where(F.col("place") <= min_support)
        .groupBy("item")
        .agg(
            F.expr(
                f"collect_list(basket) FILTER (WHERE place < {min_support}) AS aside"
            ),
            F.expr(f"max(size) FILTER (WHERE place = {min_support}) AS largest_kept"),
        )
    )
    prefix_df = salted_join(
        large_df, deferred_df, ["item"], hot_items, "basket", "left"
    )
    prefix_df = prefix_df.where("aside IS NULL OR NOT array_contains(aside, basket)")
    candidates_df = _count_pairs(
        _pairs_in_small_baskets(small_df).unionByName(
            _pairs_in_blocks(prefix_df, block_size, hot_baskets)
        )
    )
    return _add_deferred_counts(
        candidates_df, deferred_df, large_df, min_support, hot_items
    )


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("item_a", "item_b").agg(F.expr("count(*) AS together"))


def _pairs_in_small_baskets(baskets_df: DataFrame) -> DataFrame:
    return baskets_df.selectExpr(
        "items", "posexplode(items) AS (position, item_a)"
    ).selectExpr("item_a", "explode(slice(items, position + 2, size(items))) AS item_b")


def _pairs_in_blocks(
    items_df: DataFrame, block_size: int, hot_baskets: list
) -> DataFrame:
    """Hash each basket's items into blocks and self-join them, with a separate join key for each pair of blocks."""
    block_counts_df = items_df.groupBy("basket").agg(
        F.expr(f"ceil(count(*) / {block_size}) AS blocks")
    )
    replicated_df = salted_join(
        items_df, block_counts_df, ["basket"], hot_baskets, "item"
    ).selectExpr(
        "basket",
        "item",
        "pmod(xxhash64(item), blocks) AS own",
        "explode(sequence(0L, blocks - 1)) AS other",
    )
    left_df = replicated_df.toDF("basket", "item_a", "block_a", "block_b")
    right_df = replicated_df.toDF("basket", "item_b", "block_b", "block_a")
    # The join has a high fan-out, so its small input must not cause partitions to be coalesced or the shuffle skipped.
    num_partitions = shuffle_partitions(items_df.sparkSession)
    join_keys = ["basket", "block_a", "block_b"]
    pairs_df = left_df.repartition(num_partitions, *join_keys).join(
        right_df.repartition(num_partitions, *join_keys), join_keys
    )
    return pairs_df.where("item_a < item_b").select("item_a", "item_b")


def _add_deferred_counts(
    candidates_df: DataFrame,
    deferred_df: DataFrame,
    large_df: DataFrame,
    min_support: int,
    hot_items: list,
) -> DataFrame:
    """Add the shared baskets that were deferred for either item to the candidate counts.

    Baskets deferred for both items come from intersecting the two lists. A basket deferred for only one item is looked
    up for the other, unless the other's ``largest_kept`` size rules out a match. Every additional basket contains both
    items and is in the list with the lower size cutoff, so a count can grow by at most the length of the shorter list.
    Pairs that cannot reach ``min_support`` are pruned before each shuffle.
    """
    for side, other_side in [("a", "b"), ("b", "a")]:
        side_deferred_df = deferred_df.toDF(
            f"item_{side}", f"aside_{side}", f"largest_kept_{side}"
        )
        candidates_df = salted_join(
            candidates_df,
            side_deferred_df,
            [f"item_{side}"],
            hot_items,
            f"item_{other_side}",
            "left",
        )
        candidates_df = candidates_df.where(
            f"together + zeroifnull(array_size(aside_{side})) >= {min_support}"
        )
    lookups_df = (
        candidates_df.selectExpr(
            "item_a",
            "item_b",
            "together + zeroifnull(array_size(array_intersect(aside_a, aside_b))) AS together",
            f"concat({_deferred_lookups_sql('a', 'b')}, {_deferred_lookups_sql('b', 'a')}) AS lookups",
        )
        .where(f"together + zeroifnull(array_size(lookups)) >= {min_support}")
        .selectExpr(
            "item_a",
            "item_b",
            "together",
            "xxhash64(item_a, item_b) AS pair",
            "inline_outer(lookups)",
        )
    )
    return (
        salted_join(
            lookups_df, large_df, ["item", "basket"], [*hot_items, None], "pair", "left"
        )
        .where(f"size IS NOT NULL OR together >= {min_support}")
        .groupBy("item_a", "item_b")
        .agg(F.expr("max(together) + count(size) AS together"))
        .where(F.col("together") >= min_support)
    )


def _deferred_lookups_sql(side: str, other_side: str) -> str:
    """Build SQL for the (basket, item) lookup keys of baskets deferred for one item that may contain the other."""
    may_match_sql = f"largest_kept_{other_side} >= zeroifnull(largest_kept_{side})"
    baskets_sql = (
        f"if({may_match_sql}, array_except(aside_{side}, aside_{other_side}), array())"
    )
    return f"transform({baskets_sql}, basket -> struct(basket AS basket, item_{other_side} AS item))"
