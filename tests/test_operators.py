"""Tests for the generic operators, checked against brute-force implementations."""

import itertools
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, settings, values
from tillbook.facts.pos import STORE_KEYS, get_dated_lines, aggregate_store_receipts
from tillbook.operators import periods
from tillbook.operators.components import connected_components
from tillbook.operators.cooccurrence import frequent_pairs
from tillbook.operators.currency import join_rate_as_of
from tillbook.operators.literals import literal_table
from tillbook.operators.ordering import with_next_row, with_running_total
from tillbook.plans.calendar import Calendar, run_dates
from tillbook.sources.tables import Sources

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "9",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_running_totals_match_exploding_lines_per_period(
    spark, hostile_dir, monkeypatch
):
    sources = Sources(spark, hostile_dir)
    receipts_df = aggregate_store_receipts(get_dated_lines(sources), sources)
    calendar = Calendar(run_dates("2025-02-20", "2025-04-02"), with_prior=True)

    def compute_totals(max_copies: int):
        monkeypatch.setattr(periods, "MAX_LINE_COPIES", max_copies)
        totals_df = periods.period_totals(
            receipts_df, calendar, STORE_KEYS, invoices=True, document_unit_places=2
        )
        return totals_df.select(sorted(totals_df.columns))

    assert_same_rows(compute_totals(0), compute_totals(1000))


def test_join_rate_as_of(spark):
    def march_date(day: int | None):
        return day and date(2025, 3, day)

    rates = [
        ("A", march_date(10), 1),
        ("A", march_date(12), None),
        ("A", march_date(20), 3),
        ("B", march_date(1), 9),
    ]
    lookup_keys = [("A", march_date(day)) for day in (9, 10, 11, 19, 20, 31, None)] + [
        ("C", march_date(15))
    ]
    joined_df = join_rate_as_of(
        literal_table(spark, lookup_keys, "currency string, day date"),
        literal_table(spark, rates, "currency string, rate_date date, rate int"),
        "currency",
        "day",
    )
    assert [rate for *_, rate in values(joined_df, "currency", "day", "rate")] == [
        None,
        1,
        1,
        None,
        3,
        3,
        None,
        None,
    ]


def test_running_total_and_next_row_span_partition_boundaries(spark):
    rng = random.Random(2)
    rows = [(rng.choice("aaaaaaab"), key, rng.randrange(4)) for key in range(400)] + [
        ("c", 400, 1)
    ]
    df = literal_table(spark, rows, "kind string, key int, amount int")
    with settings(spark, MANY_PARTITIONS_CONF):
        running_df = with_running_total(df, "kind", [F.desc("amount"), "key"], "amount")
        next_row_df = with_next_row(df, "kind", "key", ["amount"])

    expected_running, expected_next = [], []
    for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        by_key = [row[1:] for row in group]
        expected_next += [
            (key, *next_row)
            for (key, _), next_row in zip(by_key, [*by_key[1:], (None, None)])
        ]
        ranked = sorted(by_key, key=lambda row: -row[1])
        totals = list(itertools.accumulate(amount for _, amount in ranked))
        expected_running += [
            (key, i + 1, totals[i], totals[-1]) for i, (key, _) in enumerate(ranked)
        ]
    assert values(
        running_df, "key", "position", "running_total", "group_total"
    ) == sorted(expected_running)
    assert values(
        next_row_df.selectExpr("key", "next.key AS next_key", "next.amount")
    ) == sorted(expected_next)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_edges = list(itertools.pairwise(rng.sample(range(600), 600)))
    star_edges = [(1500, leaf) for leaf in range(1000, 2000)]
    random_edges = [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(170)
    ]
    edges = [*path_edges, *star_edges, *random_edges, *random_edges[:20], (5000, 5000)]

    component_by_node: dict[int, set[int]] = {}
    for src, dst in edges:
        if src != dst:
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        literal_table(spark, edges, "a int, b int"), "a", "b"
    )
    assert values(components_df) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


@pytest.mark.parametrize(
    ("min_together", "block_size"), [(1, 4), (2, 4), (3, 4), (3, 1000)]
)
def test_frequent_pairs_match_brute_force(spark, min_together, block_size):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(50), rng.choice([1, 2, 3, 3, 4, 5, 9])))
        for _ in range(150)
    ]
    baskets += [sorted(rng.sample(range(60), 35)) for _ in range(4)]
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = frequent_pairs(
        literal_table(spark, items, "basket bigint, item bigint"),
        min_together,
        block_size,
    )
    assert values(pairs_df) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_together
    )


def test_frequent_pairs_counts_oversized_baskets_without_pair_explosion(spark):
    """Enumerating all pairs in two baskets of 200,000 items would produce 40 billion rows."""
    oversized_df = spark.range(200_000).selectExpr(
        "explode(array(1L, 2L)) AS basket", "id AS item"
    )
    small_df = literal_table(
        spark, [(3, 5), (3, 6), (3, -1)], "basket bigint, item bigint"
    )
    assert values(frequent_pairs(oversized_df.unionByName(small_df), 3)) == [(5, 6, 3)]
