"""Tests for LIFO allocation and matching refunds to their original sales."""

import random
from collections import defaultdict
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import Tills, settings, values, write_sources
from tillbook import finance
from tillbook.operators import allocation
from tillbook.operators.allocation import allocate_lifo
from tillbook.operators.literals import literal_table

SCHEMA = "item string, moment int, quantity bigint"


def with_shuffle_partitions(spark, count: int):
    return settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(count),
            "spark.sql.adaptive.enabled": "false",
        },
    )


def brute_force_refund_matches(rows: list[tuple]) -> list[tuple]:
    stacks = defaultdict(list)
    allocated = defaultdict(int)
    for item, moment, quantity in sorted(rows):
        stacks[item] += [moment] * quantity
        for _ in range(-quantity):
            allocated[item, moment, stacks[item].pop() if stacks[item] else None] += 1
    return [(*key, quantity) for key, quantity in allocated.items()]


@pytest.mark.parametrize("slices", [1, 23])
def test_allocation_matches_brute_force(spark, slices):
    rng = random.Random(3)
    quantities = {
        "growing": [1, 2, 5, -1],
        "shrinking": [1, -2],
        "level": [3, -3, 0],
        "jumpy": [1] * 60 + [-70],
    }
    rows = [
        (item, moment, rng.choice(quantities[item]))
        for item in quantities
        for moment in range(400)
    ]
    rows += [("hill", moment, 2 if moment < 300 else -3) for moment in range(600)]
    rows += [("one large sale", moment, -1 if moment else 290) for moment in range(300)]
    rows += [
        (f"rare {moment % 50}", moment, rng.choice([1, 2, -1])) for moment in range(150)
    ]
    with with_shuffle_partitions(spark, slices):
        actual = allocate_lifo(
            literal_table(spark, rows, SCHEMA), ["item"], ["moment"], "quantity"
        )
        actual = values(
            actual.selectExpr(
                "item", "demand.moment AS demand", "supply.moment AS supply", "quantity"
            )
        )
    assert sorted(actual, key=str) == sorted(brute_force_refund_matches(rows), key=str)


def test_large_group_is_split_across_partitions(spark, monkeypatch):
    max_partition_sizes = []
    original_unstack = allocation._unstack

    def spy_unstack(ordered, *args, **kwargs):
        sizes = ordered.groupBy(F.spark_partition_id()).count().collect()
        max_partition_sizes.append(max(size for _, size in sizes))
        return original_unstack(ordered, *args, **kwargs)

    monkeypatch.setattr(allocation, "_unstack", spy_unstack)
    df = spark.range(20_000).selectExpr(
        "'bag' AS item", "id", "if(id < 10000, 1L, -1L) AS quantity"
    )
    with with_shuffle_partitions(spark, 32):
        allocated_df = allocate_lifo(df, ["item"], ["id"], "quantity")
        assert allocated_df.where("demand.id + supply.id = 19999").count() == 10_000
    assert max(max_partition_sizes) < 20_000 / 4


def test_completed_groups_are_yielded_before_all_batches_are_read(spark, monkeypatch):
    df = literal_table(spark, [], "item bigint, line bigint, quantity bigint")
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, func, schema: func)
    batches = (
        pa.record_batch({"item": [item] * 2, "line": [1, 2], "quantity": [5, -3]})
        for item in range(100)
    )
    first_batch = next(allocation._unstack(df, ["item"])(batches))
    assert first_batch.to_pylist() == [
        {"item": 0, "demand": 2, "supply": 1, "quantity": 3}
    ]
    assert len(list(batches)) == 98


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_allocation_is_independent_of_arrow_batch_size(spark, batch_rows):
    rng = random.Random(4)
    rows = [
        (f"item {min(rng.randrange(20), 9)}", moment, rng.choice([1, 3, -2]))
        for moment in range(200)
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        actual = allocate_lifo(
            literal_table(spark, rows, SCHEMA),
            ["item"],
            ["moment"],
            "quantity",
            slices=5,
        )
        actual = values(
            actual.selectExpr(
                "item", "demand.moment AS demand", "supply.moment AS supply", "quantity"
            )
        )
    assert sorted(actual, key=str) == sorted(brute_force_refund_matches(rows), key=str)


def test_refunds_match_latest_prior_sales_by_store_and_product(spark, tmp_path):
    pos = (
        Tills("GT")
        .sell(30, 3, at="2025-01-10 04:00")
        .sell(10, 1, at="2025-03-01 12:00")
    )
    pos.sell(99, 9, at="2025-03-02 12:00", store="B").sell(
        99, 9, at="2025-03-02 12:00", category="Faldas"
    )
    pos.sell(99, 9, at="2025-03-02 12:00", state="draft")
    pos.sell("-0.10", "-1.5", at="2025-03-05 12:00").sell("-0.04", -4).sell(50, 5)
    pos.lines += pos.lines[1:2]
    matched_df = finance.refund_matching(spark, write_sources(tmp_path, **pos.tables()))
    assert values(
        matched_df, "refund_id", "sale_id", "sale_date", "units", "amount"
    ) == [
        (6, 1, date(2025, 1, 9), 0.5, -0.03),
        (6, 2, date(2025, 3, 1), 1, -0.07),
        (7, 1, date(2025, 1, 9), 2.5, -0.03),
        (7, None, None, 1.5, -0.02),
    ]
