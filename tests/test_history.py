"""Tests for backfills, the report archive and historical report documents."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest

from tests.support import (
    Tills,
    assert_same_rows,
    list_data_files,
    parse_html_tables,
    run_sql,
    values,
    write_sources,
)
from tillbook import reports
from tillbook.plans import catalog
from tillbook.reports.archive import MONDAY_FILTER, DayReportArchive
from tillbook.reports.rows import report_rows
from tillbook.sources.tables import Sources


@pytest.mark.parametrize(
    "backfill",
    [
        reports.backfill_ticket_reports,
        reports.backfill_yoy_reports,
        reports.backfill_month_close,
        partial(reports.backfill_reports, report="report_hn_all_units"),
    ],
)
def test_backfill_adds_only_missing_dates(spark, tmp_path, hostile_dir, backfill):
    def run_backfill(output, end_day: int):
        return backfill(
            spark,
            hostile_dir,
            output,
            date(2025, 3, 14),
            date(2025, 3, end_day),
            "daily",
        )

    run_backfill(tmp_path, 15)
    initial_files = list_data_files(tmp_path)
    resumed = run_backfill(tmp_path, 17).toArrow()
    all_files = list_data_files(tmp_path)
    assert initial_files < all_files
    assert_same_rows(resumed, run_backfill(None, 17))
    run_backfill(tmp_path, 17)
    assert list_data_files(tmp_path) == all_files


def test_archive_rerun_overwrites_only_mondays_and_is_idempotent(spark, tmp_path):
    pos_data = Tills("SV")
    for day in (15, 16):
        pos_data.sell(
            10, at=f"2025-03-{day} 12:00", loaded_at=f"2025-03-{day + 1} 13:00"
        )
        pos_data.sell(
            5, at=f"2025-03-{day} 12:00", loaded_at=f"2025-03-{day + 1} 13:00:01"
        )
    source = write_sources(tmp_path / "in", **pos_data.tables())
    output = tmp_path / "out"
    archive_dir = output / "day_report_archive" / "current"

    archive = DayReportArchive(Sources(spark, source), str(output))
    archive.publish_as_first_run()
    initial_files = list_data_files(archive_dir)
    archive.rerun(2, MONDAY_FILTER)
    rerun_files = list_data_files(archive_dir)
    assert [file.parts[0] for file in initial_files - rerun_files] == [
        "run_date=2025-03-17"
    ]

    second_rerun_df = reports.report_archive_rerun(spark, source, output)
    assert values(second_rerun_df, "run_date", "revision", "sales") == [
        (date(2025, 3, 16), 1, 10),
        (date(2025, 3, 17), 2, 15),
    ]
    assert list_data_files(archive_dir) == rerun_files


def test_archive_handles_new_dates_open_dates_and_additional_reruns(spark, tmp_path):
    pos_data = Tills("SV").sell(10, at="2025-03-12 12:00", loaded_at="2025-03-12 13:00")
    pos_data.sell(5, at="2025-03-12 12:00", loaded_at="2025-03-14").sell(
        1, at="2025-03-13 20:00", loaded_at="2025-03-14"
    )

    def run_archive(**options) -> list[tuple]:
        source = write_sources(tmp_path / "in", **pos_data.tables())
        archive_df = reports.report_archive_rerun(
            spark, source, tmp_path / "out", **options
        )
        return [
            (run_date.day, *rest)
            for run_date, *rest in values(archive_df, "run_date", "revision", "sales")
        ]

    assert run_archive() == [(13, 1, 10), (14, 1, 1)]
    pos_data.sell(2, at="2025-03-14 03:00", loaded_at="2025-03-14 04:00").sell(
        7, loaded_at="2025-03-15 13:00"
    )
    assert run_archive(rerun="run_date = '2025-03-13'") == [
        (13, 2, 15),
        (14, 1, 3),
        (16, 1, 7),
    ]


def test_open_month_is_recomputed_until_closed(spark, tmp_path):
    movements = []

    def add_sale_and_backfill(total: int, day: str) -> list[tuple]:
        movements.append(
            {
                "c_localidad": "L",
                "c_concepto": "VEN",
                "f_fecha": day,
                "total": total,
                "loaded_at": day,
            }
        )
        # A second row is needed to advance the load watermark to this date.
        movements.append({"id": 1, "c_concepto": "TRS", "loaded_at": day})
        branches = [{"country": "VE", "col0": "L", "col1": "Centro"}]
        source = write_sources(
            tmp_path / "in", branch_movement=movements, business_units=branches
        )
        month_close_df = reports.backfill_month_close(spark, source, tmp_path)
        return [total for _, total in values(month_close_df, "run_date", "sales")]

    assert add_sale_and_backfill(100, "2025-03-10") == [100]
    assert add_sale_and_backfill(900, "2025-03-31") == [1_000]
    assert add_sale_and_backfill(5, "2025-04-02") == [1_000, 5]
    march_partition = (
        tmp_path / "backfill" / "rows" / "report=ve_month_close" / "run_date=2025-04-01"
    )
    march_files = list_data_files(march_partition)
    assert (
        add_sale_and_backfill(6, "2025-04-03") == [1_000, 11]
        and list_data_files(march_partition) == march_files
    )


def test_cadence_backfill_matches_individual_report_runs(spark, sample_dir):
    mondays = [date(2025, 3, 10), date(2025, 3, 17)]
    backfill_df = reports.backfill_reports(spark, sample_dir, None, *mondays, "monday")
    for spec in catalog.SCHEDULE["monday"]:
        first_df, second_df = (
            report_rows(Sources(spark, sample_dir), spec, [day]) for day in mondays
        )
        assert_same_rows(
            backfill_df.where(backfill_df.report == spec.name).drop("report"),
            first_df.union(second_df),
        )


def test_report_documents_match_aggregated_order_lines(spark, tmp_path, hostile_dir):
    lines = run_sql(
        hostile_dir,
        """SELECT l.country, (l.create_date - INTERVAL 5 HOUR)::DATE AS day, s.config_name AS store, o.name,
                  coalesce(price_subtotal, 0) AS sales, coalesce(qty, 0) AS units
           FROM pos_order_line l JOIN pos_order o ON o.id = order_id JOIN pos_session s ON s.id = session_id
           WHERE day IS NOT NULL AND store IS NOT NULL""",
    ).to_pylist()

    def format_metrics(sales: Decimal, units: Decimal, invoices: int) -> list[str]:
        return [
            *(
                f"{value.quantize(Decimal('0.01'), ROUND_HALF_UP) + 0:,}"
                for value in (sales, units)
            ),
            str(invoices),
        ]

    def build_expected_table(
        country: str, start_date: date, end_date: date
    ) -> list[list[str]]:
        lines_by_store = defaultdict(list)
        for line in lines:
            if line["country"] == country and start_date <= line["day"] <= end_date:
                lines_by_store[line["store"]].append(line)
        totals = {
            store: (
                sum(line["sales"] for line in store_lines),
                sum(line["units"] for line in store_lines),
                len({line["name"] for line in store_lines} - {None}),
            )
            for store, store_lines in sorted(lines_by_store.items())
        }
        rows = [
            [str(position), store, *format_metrics(*metrics)]
            for position, (store, metrics) in enumerate(totals.items(), 1)
        ]
        return [*rows, ["", "Total", *format_metrics(*map(sum, zip(*totals.values())))]]

    reports.report_documents(spark, hostile_dir, tmp_path)
    documents = reports.report_documents(
        spark, hostile_dir, tmp_path, as_files=True
    ).collect()
    document_keys = sorted(
        (row.country, row.run_date - timedelta(days=1)) for row in documents
    )
    assert document_keys == sorted({(line["country"], line["day"]) for line in lines})
    for row in documents:
        day = row.run_date - timedelta(days=1)
        expected = [
            (row.day_title, build_expected_table(row.country, day, day)),
            (row.mtd_title, build_expected_table(row.country, day.replace(day=1), day)),
        ]
        assert [
            (title, rows[1:]) for title, rows in parse_html_tables(row.html).items()
        ] == expected
        assert [row.day_stores, row.mtd_stores] == [
            len(rows) - 1 for _, rows in expected
        ]
        (file,) = (tmp_path / "report_document_files").glob(
            f"country={row.country}/run_date={row.run_date}/part-*"
        )
        assert file.read_bytes().decode("utf-8") == f"{row.html}\n"
