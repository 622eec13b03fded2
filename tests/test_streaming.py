"""Streaming jobs must match the batch result regardless of micro-batch boundaries and restarts."""

import itertools
import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.support import (
    Tills,
    build_arrow_table,
    assert_same_rows,
    list_data_files,
    rows_read,
    run_sql,
    values,
    write_sources,
)
from tillbook import streaming
from tillbook.sources.staged import StagedTable
from tillbook.sources.tables import Sources
from tillbook.streaming.closing import DailyFeed

STREAMED_TABLES = {
    "stream_daily_store_sales": ["pos_order_line", "pos_order"],
    "stream_sales_corrections": ["pos_order_line", "pos_order"],
    "incremental_daily_sales": ["pos_order_line"],
    "stream_month_to_date": ["flat_invoice"],
    "stream_line_dedup": ["pos_order_line"],
    "stream_order_line_match": ["pos_order_line", "pos_order"],
    "stream_ledger_revenue": ["ledger_document", "journal_entry"],
}
NUM_PARTS = 3


def inject_failure_after(
    monkeypatch, target_class: type, method_name: str, call_number: int
) -> None:
    """Patch a method so that call ``call_number`` (1-based) raises after the original method completes."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count(1)

    def failing_wrapper(*args):
        original(*args)
        if next(call_counter) == call_number:
            raise InterruptedError("stopped")

    monkeypatch.setattr(target_class, method_name, failing_wrapper)


def test_stream_reads_source_partitioned_by_country(spark, tmp_path):
    rows = [
        {"id": 1, "country": "SV"},
        {"id": 2, "country": "MX"},
        {"id": 2, "country": "MX"},
    ]
    pq.write_to_dataset(
        build_arrow_table("pos_order_line", rows),
        tmp_path / "pos_order_line.parquet",
        ["country"],
    )
    assert values(
        streaming.stream_line_dedup(spark, str(tmp_path)), "id", "country"
    ) == [(1, "SV"), (2, "MX")]


def test_late_and_undated_lines_are_quarantined(spark, tmp_path, hostile_dir):
    streaming.stream_daily_store_sales(spark, hostile_dir, tmp_path)
    expected = run_sql(
        hostile_dir,
        """SELECT id AS line_id, if(create_date IS NULL, 'undated', 'late') AS reason FROM pos_order_line
           WHERE create_date IS NULL OR loaded_at > (create_date - INTERVAL 5 HOUR)::DATE + INTERVAL 37 HOUR""",
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/stream_daily_store_sales/set_aside")
    assert_same_rows(quarantine_df.select("line_id", "reason"), expected)


def test_merge_resumes_from_first_unprocessed_batch(spark, tmp_path, monkeypatch):
    builder = Tills("SV").sell(1, at="2025-01-10 12:00", loaded_at="2025-01-10 13:00")
    for loaded_at in ("2025-03-15 13:00", "2025-04-02", "2025-07-02"):
        builder.sell(10, name="R", loaded_at=loaded_at)
    source_dir = write_sources(tmp_path / "in", **builder.tables())
    output_dir = tmp_path / "out"
    january_partition = (
        output_dir / "late_rows_merge" / "store_days" / "current" / "month=2025-01-01"
    )

    inject_failure_after(monkeypatch, StagedTable, "replace", 1)
    with pytest.raises(StreamingQueryException, match="stopped"):
        streaming.late_rows_merge(spark, source_dir, output_dir)
    files_before = list_data_files(january_partition)

    for _ in range(2):
        merged_df = streaming.late_rows_merge(spark, source_dir, output_dir)
        assert values(merged_df, "sales", "invoices", "batches") == [
            (1, 1, 1),
            (30, 1, 3),
        ]

    builder.sell(5, loaded_at="2025-07-03")
    write_sources(
        tmp_path / "in",
        1,
        pos_order_line=builder.lines[-1:],
        pos_order=builder.orders[-1:],
    )
    updated_df = streaming.late_rows_merge(spark, source_dir, output_dir)
    assert values(updated_df, "sales", "invoices", "batches") == [(1, 1, 1), (35, 2, 3)]
    assert files_before and list_data_files(january_partition) == files_before


def test_days_close_by_load_time_without_losing_lines(spark, tmp_path):
    builder = Tills("SV").sell(10, name="R", loaded_at="2025-03-15 12:01")
    builder.sell(20, name="R", at="2025-03-16 04:59:59.9", loaded_at="2025-03-16 13:00")
    builder.sell(3_000, at="2035-03-15 12:00", loaded_at="2025-03-15 12:01")
    builder.sell(2, at="2025-03-16 13:00", loaded_at="2025-03-16 13:00:01").sell(
        60, store=None, loaded_at="2025-03-16"
    )
    builder.sell(500, loaded_at="2025-03-17 09:00").sell(
        400, loaded_at="2025-03-15 12:01"
    ).sell(70, at=None)
    builder.sell(1, at="2025-03-17 14:00", loaded_at="2025-03-17 14:00")
    builder.sell(0, at=None, loaded_at="2025-03-16 13:00:01").sell(
        0, at=None, loaded_at="2025-03-17 14:00"
    )
    tables = builder.tables()
    lines = tables.pop("pos_order_line")
    source_dir = write_sources(tmp_path / "in", **tables)

    def process_batch(part: int, new_lines: list[dict]):
        write_sources(tmp_path / "in", part, pos_order_line=new_lines)
        closed_days_df = streaming.incremental_daily_sales(
            spark, source_dir, tmp_path / "out"
        )
        return values(closed_days_df, "business_date", "sales", "invoices")

    assert process_batch(0, lines[:3]) == []
    assert process_batch(1, lines[3:5]) == []
    assert process_batch(2, lines[9:10]) == [(date(2025, 3, 15), 30, 1)]
    assert process_batch(3, lines[5:9] + lines[10:]) == [
        (date(2025, 3, 15), 30, 1),
        (date(2025, 3, 16), 2, 1),
    ]
    feed = DailyFeed(
        Sources(spark, source_dir), f"{tmp_path}/out/incremental_daily_sales"
    )
    assert values(feed.open_orders(), "sales") == [(1,)]
    rejected_sales = {
        "future_dated": 3_000,
        "no_store": 60,
        "late": 500,
        "day_closed": 400,
        "undated": 70,
    }
    assert values(feed.set_aside(), "reason", "sales") == sorted(
        [*rejected_sales.items(), ("undated", 0), ("undated", 0)]
    )


def test_late_line_and_late_order_each_create_new_version(spark, tmp_path):
    builder = (
        Tills("SV")
        .sell(10, name="R", loaded_at="2025-03-16 13:00")
        .sell(5, name="R", loaded_at="2025-03-16 13:01")
    )
    builder.sell(2, loaded_at="2025-03-15 12:30").sell(99, loaded_at="2025-03-15 12:30")
    builder.orders[2]["loaded_at"] = "2025-03-19 08:00"
    source_dir = write_sources(
        tmp_path / "in", **(builder.tables() | {"pos_order": builder.orders[:3]})
    )
    versions_df = streaming.stream_sales_corrections(spark, source_dir).selectExpr(
        "period",
        "day(run_date)",
        "sales",
        "invoices",
        "waited_lines",
        "day(replaced_on)",
    )
    expected = [(16, 10, 1, 0, 17), (17, 15, 1, 0, 19), (19, 17, 2, 1, None)]
    assert values(versions_df) == [
        (period, *version) for period in ("day", "month") for version in expected
    ]


def test_load_scans_source_once_and_staged_copy_twice(spark, tmp_path):
    invoices = [
        {"total_price": 1, "loaded_at": loaded_at}
        for loaded_at in ("2025-01-01", "2025-06-01")
    ] * 500
    source_dir = write_sources(tmp_path / "in", flat_invoice=invoices)
    with rows_read(spark) as rows_per_stage:
        streaming.dated_source_load(spark, source_dir, tmp_path / "out")
    assert sum(rows_per_stage) == 3 * len(invoices)


def test_incremental_load_is_append_only(spark, tmp_path):
    invoice = {"document_date": "2025-01-05", "total_price": 7}
    source_dir = write_sources(
        tmp_path / "in", flat_invoice=[invoice, invoice, {"total_price": 1}]
    )
    table_path = tmp_path / "out" / "dated_sources" / "flat_invoice.parquet"
    streaming.dated_source_load(spark, source_dir, tmp_path / "out")
    files_before = list_data_files(table_path)

    write_sources(
        tmp_path / "in",
        1,
        flat_invoice=[invoice | {"loaded_at": "2025-03-16 13:00:01"}],
    )
    summary_df = streaming.dated_source_load(spark, source_dir, tmp_path / "out")
    columns = ("country", "business_date", "row_count", "added_rows", "amount")
    assert values(summary_df, *columns) == [
        ("PE", date(2025, 1, 5), 3, 1, 21),
        ("PE", None, 1, 0, 1),
    ]
    assert len(files_before) == 2 and files_before < list_data_files(table_path)


def test_landing_files_are_ingested_once_and_bad_records_quarantined(spark, tmp_path):
    landing_dir = tmp_path / "dropped"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    valid_record = '{"c_localidad": "L1", "c_concepto": "VEN", "f_fecha": "2025-03-15", "total": 1234567890123456.78}'
    # These bad records are synthetic.
    bad_records = [
        valid_record[:10],
        f"{valid_record} x",
        json.dumps({"c_localidad": "L1", "f_fecha": "soon", "total": 2}),
    ]
    (landing_dir / "first.json").write_text("\n".join([valid_record, *bad_records]))
    streaming.ingest_movement_files(spark, str(landing_dir), output_dir)
    (landing_dir / "second.json").write_text(valid_record)
    summary_df = streaming.ingest_movement_files(spark, str(landing_dir), output_dir)

    assert values(summary_df.selectExpr("status", "row_count", "string(total)")) == [
        ("accepted", 2, "2469135780246913.56"),
        ("incomplete", 1, "2.00"),
        ("malformed", 2, "0.00"),
    ]
    quarantine_df = spark.read.parquet(f"{output_dir}/movement_files/records").where(
        "result = 'quarantine'"
    )
    assert values(quarantine_df, "raw_text") == sorted((text,) for text in bad_records)
