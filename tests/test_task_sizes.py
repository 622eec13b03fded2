"""Line-level jobs must scale by adding tasks as history grows, keeping the rows per task bounded."""

import pytest

from tests.support import (
    Tills,
    assert_same_rows,
    run_reference_sql,
    logged_events,
    settings,
    write_sources,
)
from tillbook.cli import JOBS
from tillbook.operators import skew

LINES, ROWS_PER_TASK = 4_000, 200


@pytest.fixture(scope="module")
def many_products_dir(tmp_path_factory) -> str:
    """Write two years of skewed sales lines: a third share one product and the rest rarely repeat a product."""
    builder = Tills("MX")
    for i in range(LINES):
        category = f"Blusas {i // 2}" if i % 3 else "Bolsas"
        builder.sell(
            1 + i % 17,
            1 if i % 11 else -1,
            at=f"{2024 + i % 2}-03-15 12:00",
            category=category,
        )
    return write_sources(tmp_path_factory.mktemp("many_products"), **builder.tables())


def shuffled_rows_per_task(stage_info: dict) -> float:
    metrics = {metric["Name"]: metric["Value"] for metric in stage_info["Accumulables"]}
    return (
        metrics.get("internal.metrics.shuffle.read.recordsRead", 0)
        / stage_info["Number of Tasks"]
    )


@pytest.mark.parametrize("job", ["price_volume_mix", "top_products"])
def test_task_size_is_bounded_with_few_shuffle_partitions(
    spark, monkeypatch, many_products_dir, job
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, spark_conf), logged_events(spark, "StageCompleted") as stages:
        assert_same_rows(
            JOBS[job](spark, many_products_dir),
            run_reference_sql(job, many_products_dir),
        )
    assert (
        0
        < max(shuffled_rows_per_task(stage["Stage Info"]) for stage in stages)
        < 3 * ROWS_PER_TASK
    )
