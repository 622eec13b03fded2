"""Tests for the output tables and files written by the fact, quality and report jobs."""

import csv
from datetime import date

import pytest

from tests.support import (
    Tills,
    list_data_files,
    make_ledger_document,
    make_rate_feed_row,
    values,
    write_sources,
)
from tillbook import facts, quality, reports
from tillbook.operators.controls import ControlTotalError


def list_partition_dirs(path) -> set[str]:
    return {str(file.parent) for file in list_data_files(path)}


def test_pos_fact_reload_overwrites_only_requested_month_partition(spark, tmp_path):
    builder = (
        Tills("HN")
        .sell(1, at="2025-02-10 12:00")
        .sell(2, at="2025-04-02 12:00", create_date="2025-03-31 12:00")
    )
    table_path = tmp_path / "out" / "pos_sales_fact"
    facts.pos_sales_fact(
        spark, write_sources(tmp_path / "in", **builder.tables()), tmp_path / "out"
    )
    files_before = list_data_files(table_path)

    source_dir = write_sources(
        tmp_path / "in", **builder.sell(3).sell(4, at="2025-02-11 12:00").tables()
    )
    fact_df = facts.pos_sales_fact(
        spark, source_dir, tmp_path / "out", date(2025, 3, 20), date(2025, 3, 20)
    )
    assert values(fact_df, "amount") == [(1,), (2,), (3,)]
    assert [
        str(file.parent) for file in files_before - list_data_files(table_path)
    ] == ["country=HN/month=2025-03-01"]


def test_reload_fails_instead_of_leaving_stale_month_partition(spark, tmp_path):
    builder = Tills("SV").sell(1, at="2025-02-10 12:00").sell(2)
    facts.pos_sales_fact(
        spark, write_sources(tmp_path / "in", **builder.tables()), tmp_path / "out"
    )
    files_before = list_data_files(tmp_path / "out")

    source_dir = write_sources(tmp_path / "corrected", **Tills("SV").sell(3).tables())
    with pytest.raises(ControlTotalError, match="2025-02-01"):
        facts.pos_sales_fact(spark, source_dir, tmp_path / "out", date(2025, 2, 1))
    assert list_data_files(tmp_path / "out") == files_before


def test_pos_fact_rerun_is_idempotent(spark, tmp_path):
    builder = Tills("SV").sell(1, at="2025-04-01 04:00").sell(2, at=None)
    source_dir = write_sources(tmp_path / "in", **builder.tables())
    for _ in range(2):
        fact_df = facts.pos_sales_fact(spark, source_dir, tmp_path / "out")
    assert values(fact_df, "amount") == [(1,), (2,)]
    assert list_partition_dirs(tmp_path / "out" / "pos_sales_fact") == {
        "country=SV/month=2025-03-01",
        "country=SV/month=__HIVE_DEFAULT_PARTITION__",
    }


def test_country_reload_preserves_other_country_partitions(spark, tmp_path):
    def write_input(dir_name: str, amount: int) -> str:
        invoice = {"document_date": "2025-03-15", "total_price": amount}
        return write_sources(
            tmp_path / dir_name,
            flat_invoice=[invoice],
            **Tills("SV").sell(amount).tables(),
        )

    output_dir = tmp_path / "out"
    facts.group_daily_sales(spark, write_input("old", 1), output_dir)
    files_before = list_data_files(output_dir / "group_daily_sales" / "country=SV")
    daily_sales_df = facts.group_daily_sales(
        spark, write_input("new", 2), output_dir, countries=["PE"]
    )
    assert values(daily_sales_df, "country", "sales") == [("PE", 2), ("SV", 1)]
    assert (
        list_data_files(output_dir / "group_daily_sales" / "country=SV") == files_before
    )


def test_every_line_is_either_clean_or_quarantined(spark, tmp_path):
    builder = Tills("SV").sell(1).sell(None, at=None, store=None, user=9)
    builder.lines *= 2
    source_dir = write_sources(
        tmp_path / "in", res_users=[{"id": 1}], **builder.tables()
    )
    quarantine_df = quality.pos_line_quarantine(spark, source_dir, tmp_path / "out")
    assert values(quarantine_df, "id", "reasons", "copies") == [
        (2, "no_date,no_number,no_store,no_user", 2)
    ]
    clean_df = spark.read.parquet(f"{tmp_path}/out/checked_pos_lines/result=clean")
    assert values(clean_df, "id", "country", "qty") == [(1, "SV", 1)]


def test_malformed_payloads_are_quarantined_with_raw_text(spark, tmp_path):
    # The truncated payload is synthetic.
    payloads = [
        make_rate_feed_row("2025-03-01", '{"rates": {"MXN": 20}}'),
        make_rate_feed_row("2025-03-03", '{"rates": {"MXN": 2'),
    ]
    quality.fx_snapshot_rates(
        spark, write_sources(tmp_path / "in", fx_rate=payloads), tmp_path / "out"
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/out/daily_rates"),
        "rate_date",
        "status",
        "effective_rate",
    ) == [
        (date(2025, 3, 1), "ok", 20),
        (date(2025, 3, 2), "no_feed", 20),
        (date(2025, 3, 3), "bad_payload", 20),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/bad_rate_payloads")
    assert values(quarantine_df) == [(date(2025, 3, 3), payloads[1]["payload"])]


def test_each_incomplete_report_raises_one_alert(spark, tmp_path):
    source_dir = write_sources(tmp_path / "in", **Tills("SV").sell(1).tables())
    reports.report_completeness(
        spark, source_dir, tmp_path / "out", date(2025, 3, 15), date(2025, 3, 17)
    )
    alerts_df = spark.read.parquet(f"{tmp_path}/out/report_alerts")
    assert alerts_df.count() == 9 * 3 - 1
    assert values(alerts_df.where("country = 'SV'"), "run_date", "status") == [
        (date(2025, 3, 15), "empty_mtd"),
        (date(2025, 3, 17), "empty_day"),
    ]


def test_export_writes_standard_csv_and_overwrites_previous_output(
    spark, tmp_path, hostile_dir
):
    label = ' Ñ, "two"\nlines '
    invoices = [
        {"document_date": day, "store_departament": label, "total_price": 1}
        for day in ("2025-03-15", None)
    ]
    reports.result_csv_export(spark, hostile_dir, tmp_path / "out")
    reports.result_csv_export(
        spark, write_sources(tmp_path / "in", flat_invoice=invoices), tmp_path / "out"
    )

    export_dir = tmp_path / "out" / "day_results"
    assert list_partition_dirs(export_dir) == {"month=2025-03", "month=undated"}
    (csv_path,) = export_dir.glob("month=2025-03/*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            [
                "document_date",
                "store_name",
                "store_departament",
                "sales",
                "units",
                "invoices",
            ],
            ["2025-03-15", "", label, "1.00", "0.0000", "0"],
        ]


def test_manually_maintained_lookup_files_are_read_by_column_position(spark, tmp_path):
    csv_by_country = {
        "PA": "x,First,01\r\nx,Other,1\r\nx,B,02\r\nx,A,02\r\nx,,03\r\n",
        "VE": "L1,Norte\n",
        "GT": "1,2,3\n",
    }
    for country, text in csv_by_country.items():
        partition_dir = tmp_path / "lookups" / f"country={country}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "stores.csv").write_bytes(text.encode())
    lines = [("any", "01", 1, 5), ("any", "09", 1, 7)]
    source_dir = write_sources(
        tmp_path / "in", ledger_document=[make_ledger_document("PA", 1, lines)]
    )
    coverage_df = quality.lookup_coverage(spark, source_dir, str(tmp_path / "lookups"))
    assert values(coverage_df, "code", "store", "amount", "status") == [
        ("01", "First", 5, "ok"),
        ("02", "A", 0, "ambiguous"),
        ("03", None, 0, "unnamed"),
        ("09", None, 7, "unlisted"),
        ("1", "Other", 0, "unused"),
        ("L1", "Norte", 0, "unused"),
    ]
