"""Tests for query plan properties that matter at scale but do not show up in results on small inputs."""

import inspect
import random
import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.hostile import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    logged_events,
    rows_read,
    settings,
    write_sources,
)
from tillbook.cli import JOBS
from tillbook.facts.pos import (
    get_indexed_lines,
    join_orders,
    get_pos_lines,
    get_pos_orders,
)
from tillbook.facts.reported_tills import with_pos_slices
from tillbook.operators.key_ranges import (
    MAX_NUMBER_RANGES,
    MAX_RANGES,
    MAX_SERIES,
    bucket_ranges,
    key_buckets,
    key_ranges,
    document_number_filter,
)
from tillbook.operators.literals import literal_table
from tillbook.operators.skew import salted_join_by_count
from tillbook.plans import catalog
from tillbook.plans.spec import TILL_MODELS
from tillbook.reports.rows import build_report_calendar, report_rows
from tillbook.sources import tables
from tillbook.sources.schemas import (
    ENTRY_DOCUMENT_FK,
    LINE_ORDER_FK,
    ORDER_SESSION_FK,
    SALE_PRODUCT_FK,
    SCHEMAS,
)
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint
from tillbook.streaming.compacted import CompactedLog

RUN_DATES = [date(2025, 3, 16)]
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_BROADCAST_NO_AQE = NO_BROADCAST | {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}
UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
POS_TABLES = ["pos_order_line", "pos_order"]
TABLES_READ = dict.fromkeys(TILL_MODELS, POS_TABLES) | {
    "tills_and_orders": [*POS_TABLES, "sale_order_line"],
    "flat_invoices": ["flat_invoice"],
    "movements": ["branch_movement"],
    "ledger_documents": ["ledger_document", "journal_entry"],
    "journal_postings": ["ledger_document", "journal_entry"],
}
# The legacy comparison is excluded because it returns materialized results and uses the same plans as the reports.
ANALYSES = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
    and name not in ("lookup_coverage", "legacy_figures_comparison")
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_partition_sizes(df) -> list[int]:
    return list(
        Counter(
            partition_id
            for partition_id, *_ in df.select(F.spark_partition_id(), "*").collect()
        ).values()
    )


def find_table_scan(plan: str, table: str) -> str:
    (scan,) = re.findall(
        rf"Location: [^\n]*/{table}\.parquet\]\n.*?ReadSchema: [^\n]*", plan, re.DOTALL
    )
    return scan


@pytest.mark.parametrize("job", ANALYSES)
def test_analysis_avoids_cross_joins_and_forced_broadcasts(
    spark, plan_of, hostile_dir, job
):
    with settings(spark, NO_BROADCAST):
        plan = plan_of(JOBS[job](spark, hostile_dir))
    assert not re.search(UNSCALABLE_OPERATORS, plan)
    if "BroadcastExchange" in plan:
        assert job in (
            "run_calendar",
            "literal_window_gap",
        ), "only calendars may be broadcast whatever their size"


@pytest.mark.parametrize("report", catalog.REPORTS)
def test_report_scans_each_large_table_once(spark, plan_of, sample_dir, report):
    """Count rows read over the whole call, so scans that run before the final plan are included."""
    sources = Sources(spark, sample_dir)
    spec = catalog.REPORTS[report]
    with rows_read(spark) as stage_row_counts:
        df = report_rows(sources, spec, RUN_DATES)
        df.collect()
    table_sizes = {
        table: pq.read_metadata(f"{sample_dir}/{table}.parquet").num_rows
        for table in SCHEMAS
    }
    large_sizes = [table_sizes[table] for table in TABLES_READ[spec.model]]
    assert (
        sum(large_sizes)
        <= sum(count for count in stage_row_counts if count >= min(large_sizes))
        < sum(large_sizes) + min(large_sizes)
    )
    assert not re.search(f"{UNSCALABLE_OPERATORS}|SinglePartition", plan_of(df))


def test_slicing_pushes_down_filters_and_prunes_columns(
    spark, plan_of, monkeypatch, sample_dir
):
    plans = []
    monkeypatch.setattr(
        tables, "checkpoint", lambda df: plans.append(plan_of(df)) or checkpoint(df)
    )
    with_pos_slices(
        Sources(spark, sample_dir),
        {catalog.SV: build_report_calendar(catalog.SV, RUN_DATES)},
    )
    lines_scan = find_table_scan(plans[0], "pos_order_line")
    orders_scan = find_table_scan(plans[1], "pos_order")
    assert (
        "EqualTo(country,SV)" in lines_scan
        and "product_id" not in lines_scan
        and "loaded_at" not in lines_scan
    )
    assert "LessThanOrEqual(id," in orders_scan


@pytest.mark.parametrize("dataset", ["sample_dir", "hostile_dir"])
def test_reports_using_line_and_order_timestamps_can_share_slices(
    request, spark, dataset
):
    sources = Sources(spark, request.getfixturevalue(dataset))
    specs = [catalog.BO_MAPPED, catalog.GT]
    shared_sources = with_pos_slices(
        sources, {spec: build_report_calendar(spec, RUN_DATES) for spec in specs}
    )
    assert (
        shared_sources["pos_order_line"].count() < sources["pos_order_line"].count() / 3
    )
    for spec in specs:
        assert_same_rows(
            report_rows(shared_sources, spec, RUN_DATES),
            report_rows(sources, spec, RUN_DATES),
        )


@pytest.mark.parametrize(("report", "most"), [("report_gt", 29), ("report_bo", 21)])
def test_publishing_report_stays_within_spark_job_limit(
    spark, sample_dir, report, most
):
    with logged_events(spark, "JobEnd") as jobs:
        JOBS[report](spark, sample_dir).collect()
    assert 0 < len(jobs) <= most


def test_slice_provides_hot_keys_and_key_filter_without_extra_jobs(spark, skewed_dir):
    sliced_sources = Sources(spark, skewed_dir).sliced("pos_order_line")
    orders_df = sliced_sources["pos_order"]
    with logged_events(spark, "JobEnd") as jobs:
        assert set(sliced_sources.hot_keys(LINE_ORDER_FK)) == {1, None}
        key_filter = sliced_sources.joins_to("pos_order_line")
    assert (
        not jobs
        and sliced_sources["pos_order_line"]
        .selectExpr("order_id AS id")
        .where(~key_filter)
        .isEmpty()
    )
    assert orders_df.where(key_filter).count() > 800


@pytest.mark.parametrize("series", [3, MAX_SERIES + 50])
def test_document_number_filter_covers_every_number(spark, series):
    numbers = [
        (f"Caja {n}ñ/{counter}",) for n in range(series) for counter in (500, 507)
    ]
    numbers = literal_table(
        spark, [*numbers, ("",), ("it's",), ("\\",), (None,)], "doc string"
    )
    range_filter = document_number_filter("doc", numbers)
    assert numbers.where(range_filter).count() == 2 * series + 3
    between_series_df = literal_table(spark, [("Caja 0ñ/499",)], "doc string")
    assert between_series_df.where(range_filter).isEmpty() == (
        series < MAX_NUMBER_RANGES
    )


def test_bucket_ranges_cover_every_key_with_under_one_percent_margin(spark):
    keys = [-(2**63), -5, 0, 1_023, 1_025, 2**63 - 1, *range(10**6, 11 * 10**5, 37)]
    buckets = (
        literal_table(spark, [(key,) for key in [*keys, None]], "id bigint")
        .select(key_buckets("id"))
        .first()[0]
    )
    ranges = bucket_ranges(*buckets)
    covered_keys = [
        key
        for key in [*keys, 1, 998_000, 1_103_000, 10**15]
        if any(low <= key <= high for low, high in ranges)
    ]
    assert len(ranges) <= MAX_RANGES and covered_keys == keys


def test_key_ranges_cover_every_key_and_skip_wide_gaps(spark):
    rng = random.Random(5)
    keys = [
        -(2**63),
        0,
        2**63 - 1,
        *(rng.randrange(10**6, 11 * 10**5) for _ in range(2000)),
    ]
    ranges = key_ranges(
        literal_table(spark, [(key,) for key in [*keys, None]], "id bigint")
    )

    def is_covered(key: int) -> bool:
        return any(low <= key <= high for low, high in ranges)

    assert len(ranges) <= MAX_RANGES and all(map(is_covered, keys))
    assert not any(map(is_covered, [1, 999_999, 1_100_000, 10**15]))
    assert key_ranges(literal_table(spark, [], "id bigint")) == []


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Write skewed edge-case tables, with a hot key, a null key or one duplicated record on a third of the rows."""
    edge_case_tables = generate_edge_case_tables()
    lines = edge_case_tables["pos_order_line"]
    duplicate_line = {
        "id": -1,
        "country": "MX",
        "order_id": 1,
        "product_id": 1,
        "create_uid": 1,
        "price_subtotal": 1,
    }
    null_key_lines = [{"id": -2 - i, "country": "MX"} for i in range(len(lines))]
    lines += [duplicate_line | {"create_date": "2025-03-15 12:00"}] * len(
        lines
    ) + null_key_lines
    for foreign_key in (ORDER_SESSION_FK, ENTRY_DOCUMENT_FK, SALE_PRODUCT_FK):
        for row in edge_case_tables[foreign_key.table][::3]:
            row[foreign_key.column] = 1
    return write_sources(tmp_path_factory.mktemp("skewed"), **edge_case_tables)


def test_duplicates_and_null_keys_are_spread_across_partitions(spark, skewed_dir):
    sources = Sources(spark, skewed_dir)
    with settings(spark, NO_BROADCAST_NO_AQE):
        assert set(sources.hot_keys(LINE_ORDER_FK)) == {1, None}
        joined_df = join_orders(
            get_indexed_lines(sources), get_pos_orders(sources), sources, "left"
        )
        sizes = get_partition_sizes(joined_df)
    assert sum(sizes) == get_pos_lines(sources).count()
    assert max(sizes) < sum(sizes) / 8


def test_salted_join_by_count_spreads_hot_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    with settings(spark, NO_BROADCAST_NO_AQE):
        sizes = get_partition_sizes(
            salted_join_by_count(df, df.groupBy("key").count(), "key", "count", "id")
        )
    assert sum(sizes) == 30_000 and max(sizes) < sum(sizes) / 8


def test_basket_pairs_of_hot_product_are_spread_across_partitions(spark, tmp_path):
    lines = [
        {"order_id": n, "product_id": product, "qty": 1}
        for n in range(3_000)
        for product in (0, 1 + n // 3)
    ]
    with settings(spark, NO_BROADCAST_NO_AQE):
        sizes = get_partition_sizes(
            JOBS["basket_pairs"](spark, write_sources(tmp_path, pos_order_line=lines))
        )
    assert sum(sizes) == 1_000 and max(sizes) < sum(sizes) / 5


def test_late_line_lookup_skips_most_log_rows_from_other_days(spark, tmp_path):
    log = CompactedLog(
        spark,
        str(tmp_path / "log"),
        "doc string, business_date date",
        sorted_by="business_date",
    )
    month_df = spark.range(900_000).selectExpr(
        "string(id) AS doc",
        "DATE'2025-03-01' AS month",
        "date_add(month, int(id % 30)) AS business_date",
        "0 AS batch",
    )
    log.append(month_df, 0)
    earlier_df = log.earlier_like(month_df.where("doc = '14'"), 1, [date(2025, 3, 1)])
    with rows_read(spark) as stage_row_counts:
        assert earlier_df.count() == 30_000
    assert 30_000 <= sum(stage_row_counts) <= 90_000
