"""Tests that basket pair counts are exact and shuffle volume stays low. All baskets are synthetic."""

import itertools
import random
from collections import Counter

import pytest

from tests.support import (
    assert_same_rows,
    run_reference_sql,
    logged_events,
    settings,
    values,
    write_sources,
)
from tillbook.analytics import basket_pairs
from tillbook.operators.cooccurrence import BLOCK_SIZE, frequent_pairs
from tillbook.operators.literals import literal_table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return literal_table(spark, rows, "basket bigint, item bigint")


def count_shuffled_rows(stages: list[dict]) -> int:
    metrics = (
        metric for stage in stages for metric in stage["Stage Info"]["Accumulables"]
    )
    return sum(
        metric["Value"]
        for metric in metrics
        if metric["Name"] == "internal.metrics.shuffle.write.recordsWritten"
    )


@pytest.mark.parametrize("min_together", [1, 2, 3, 4])
def test_pair_counts_are_exact_with_skewed_items_and_tied_basket_sizes(
    spark, min_together
):
    rng = random.Random(5)
    weights = [1 / (3 + item) for item in range(90)]
    baskets = [
        sorted(set(rng.choices(range(90), weights, k=rng.choice([2, 3, 4, 8, 9]))))
        for _ in range(150)
    ]
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    pairs_df = frequent_pairs(
        make_basket_items_df(spark, baskets), min_together, block_size=4
    )
    assert values(pairs_df) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_together
    )


def test_prunes_candidate_pairs_that_cannot_reach_min_support(spark):
    """Items form a grid. Each row is a basket that occurs once; each column is a large basket that occurs twice."""
    rows = [range(40 * row, 40 * row + 40) for row in range(41)]
    columns = [range(column, 40 * 41, 40) for column in range(40)]
    items_df = make_basket_items_df(spark, [*rows, *columns, *columns, (0, 40)])
    with settings(spark, NO_BROADCAST), logged_events(
        spark, "StageCompleted"
    ) as stages:
        assert values(frequent_pairs(items_df, 3, block_size=40)) == [(0, 40, 3)]
    candidate_count = 41 * 40 * 39 // 2
    assert 0 < count_shuffled_rows(stages) < 5 * candidate_count


def test_items_are_shuffled_by_basket_once(spark):
    items_df = make_basket_items_df(
        spark, [(0, 1, 2)] * 5_000 + [range(BLOCK_SIZE + 1)]
    )
    with settings(spark, NO_BROADCAST), logged_events(
        spark, "StageCompleted"
    ) as stages:
        assert values(frequent_pairs(items_df, 3)) == [
            (0, 1, 5_001),
            (0, 2, 5_001),
            (1, 2, 5_001),
        ]
    assert 0 < count_shuffled_rows(stages) < 1.2 * items_df.count()


def test_basket_count_for_lift_does_not_reshuffle_small_baskets(spark, tmp_path):
    baskets = [(0, 1)] * 4 + [(2,)] * 3_996
    lines = [
        {"order_id": key, "product_id": item, "qty": 1}
        for key, basket in enumerate(baskets)
        for item in basket
    ]
    source_dir = write_sources(tmp_path, pos_order_line=lines)
    with settings(spark, NO_BROADCAST), logged_events(
        spark, "StageCompleted"
    ) as stages:
        assert values(basket_pairs(spark, source_dir)) == [(0, 1, 4, 4, 4, 1_000.0)]
    # Expect two shuffles: one to deduplicate lines and one to group them by basket.
    assert 0 < count_shuffled_rows(stages) < 2.2 * len(lines)


def test_hot_basket_is_counted_once_regardless_of_size(spark):
    items_df = make_basket_items_df(
        spark, [range(20), range(20), (0, 1), (1, 2), (1, 2), (3,)]
    )
    assert values(frequent_pairs(items_df, 3)) == [(0, 1, 3), (1, 2, 4)]


def test_ignores_nulls_refunds_and_duplicate_lines_in_small_and_large_baskets(
    spark, tmp_path
):
    baskets = {
        1: range(BLOCK_SIZE),
        2: range(BLOCK_SIZE + 1),
        3: range(3 * BLOCK_SIZE),
        4: [0, 1],
        5: [7],
        6: [],
    }
    lines = [
        {"order_id": order_id, "product_id": product_id, "qty": 1}
        for order_id, basket in (baskets | {None: [0, 1]}).items()
        for product_id in (*basket, None)
    ]
    non_sale_lines = [
        {"order_id": order_id, "product_id": 2, "qty": qty}
        for order_id in (4, 7)
        for qty in (0, -1, None)
    ]
    source_dir = write_sources(tmp_path, pos_order_line=lines * 2 + non_sale_lines)
    assert_same_rows(
        basket_pairs(spark, source_dir), run_reference_sql("basket_pairs", source_dir)
    )


def test_empty_input_returns_no_pairs(spark, empty_dir):
    assert basket_pairs(spark, empty_dir).isEmpty()
