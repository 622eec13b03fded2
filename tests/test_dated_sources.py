"""Reports over sources that are kept by date give the same rows, and read little else than their periods."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    Tills,
    assert_same_rows,
    make_ledger_document,
    run_reference_sql,
    rows_read,
    values,
    write_sources,
)
from tillbook.facts.orders import get_reported_order_lines
from tillbook.facts.reported_tills import (
    build_long_range_pos_views,
    get_reported_pos_lines,
)
from tillbook.operators.controls import ControlTotalError
from tillbook.plans import catalog
from tillbook.plans.calendar import run_dates
from tillbook.reports.rows import build_report_calendar, report_rows
from tillbook.session import map_concurrently
from tillbook.sources.dated import PARTITION_DAY_BOUNDARIES
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.state import StateFile
from tillbook.sources.tables import Sources
from tillbook.streaming import dated_source_load, dated_tables
from tillbook.streaming.batches import hold_batch

RUN_DATES = [date(2025, 3, 16)]


def make_dated_sources(spark, source_dir: str, folder) -> Sources:
    dated_source_load(spark, source_dir, folder)
    for table in SCHEMAS.keys() - PARTITION_DAY_BOUNDARIES.keys():
        Sources(spark, source_dir)[table].write.parquet(
            f"{folder}/dated_sources/{table}.parquet"
        )
    return Sources(spark, folder / "dated_sources")


@pytest.fixture(scope="module")
def dated(spark, sample_dir, tmp_path_factory) -> Sources:
    return make_dated_sources(spark, sample_dir, tmp_path_factory.mktemp("dated"))


def test_every_table_shows_its_declared_columns(dated):
    for table, schema in SCHEMAS.items():
        assert dated[table].columns == schema.names


def test_every_report_gives_the_same_rows(spark, sample_dir, dated):
    def compare(spec) -> None:
        assert_same_rows(
            report_rows(dated, spec, RUN_DATES), report_rows(plain, spec, RUN_DATES)
        )

    plain = Sources(spark, sample_dir)
    map_concurrently(spark, compare, catalog.REPORTS.values())


def test_long_reports_that_share_their_scans_get_the_same_lines(
    spark, sample_dir, dated
):
    dates = run_dates("2024-10-02", "2025-03-16")
    calendars = {
        spec: build_report_calendar(spec, dates) for spec in (catalog.SV, catalog.HN)
    }
    views = build_long_range_pos_views(dated, calendars)
    for spec, calendar in calendars.items():
        sides = views[spec], Sources(spark, sample_dir)
        assert_same_rows(
            *(
                get_reported_pos_lines(side, spec, calendar).drop("row_index")
                for side in sides
            )
        )


@pytest.mark.parametrize(
    ("report", "table"),
    [("report_sv", "pos_order_line"), ("report_cr", "ledger_document")],
)
def test_a_report_skips_the_other_months_of_its_country(spark, dated, report, table):
    spec = catalog.REPORTS[report]
    history = dated[table].where(f"country = '{spec.country}'").count()
    alone = dated.view(
        lambda name, rows: rows if name == table else rows.where("false")
    )
    with rows_read(spark) as stages:
        report_rows(alone, spec, RUN_DATES).collect()
    assert 0 < max(stages) < history / 5


@pytest.mark.parametrize(
    "report", ["report_gt", "report_gt_invoiced_lines", "report_gt_all_units"]
)
def test_order_lines_are_skipped_by_either_of_their_clocks(spark, dated, report):
    spec = catalog.REPORTS[report]
    with rows_read(spark) as stages:
        get_reported_order_lines(
            dated, spec, build_report_calendar(spec, RUN_DATES)
        ).collect()
    products = dated["product_product"].count()
    assert 0 < max(set(stages) - {products}) < dated["sale_order_line"].count() / 5


def test_a_line_is_found_by_its_own_date_however_far_that_is_from_its_header(
    spark, edges
):
    rows = report_rows(edges, catalog.GT_ALL_UNITS, [date(2025, 4, 1)])
    assert values(rows.where("period = 'mtd' AND row_kind = 'store'"), "sales") == [
        (1 + 20,)
    ]


def test_the_table_of_the_other_clock_is_opened_only_in_months_that_hold_a_needed_id(
    spark, tmp_path
):
    tills = (
        Tills("GT")
        .sell(1)
        .sell(20)
        .sell(300, at="2025-06-15 12:00")
        .sell(4_000)
        .sell(50_000)
    )
    tills.lines[1]["create_date"], tills.lines[3]["create_date"] = (
        "2025-05-15 12:00",
        None,
    )
    tills.lines[4]["country"], tills.orders[4]["create_date"] = "SV", "2025-04-15 12:00"
    raw = write_sources(
        tmp_path / "raw", **(tills.tables() | {"pos_order_line": tills.lines[2:]})
    )
    dated_source_load(spark, raw, tmp_path)
    sources = make_dated_sources(
        spark,
        write_sources(tmp_path / "raw", 1, pos_order_line=tills.lines[:2]),
        tmp_path,
    )
    of_june = list(
        tmp_path.glob("dated_sources/pos_order*/country=GT/month=2025-06-01/*/*/part-*")
    )
    for file in of_june:
        file.write_text("made unreadable for the test")

    def month_total(spec) -> list[tuple]:
        return values(
            report_rows(sources, spec, RUN_DATES).where(
                "period = 'mtd' AND row_kind = 'total'"
            ),
            "sales",
        )

    assert (
        len(of_june) == 2
        and month_total(catalog.GT) == [(4_021,)]
        and month_total(catalog.SV) == [(50_000,)]
    )


def test_control_totals_and_monthly_ids_come_from_one_pass(spark, tmp_path):
    lines = [
        {"id": key, "country": "SV", "order_id": key, "price_subtotal": 1}
        for key in range(500)
    ]
    with rows_read(spark) as stages:
        dated_source_load(
            spark, write_sources(tmp_path / "raw", pos_order_line=lines), tmp_path
        )
    assert sum(stages) == 3 * len(lines)


def test_only_the_staged_copy_departs_from_the_codec_of_the_session(spark, tmp_path):
    def codecs(folder: str) -> set[str]:
        files = (tmp_path / "dated_sources" / folder).rglob("part-*")
        return {
            pq.read_metadata(file).row_group(0).column(0).compression for file in files
        }

    dated_source_load(
        spark,
        write_sources(tmp_path / "raw", flat_invoice=[{"total_price": 1}]),
        tmp_path,
    )
    assert (codecs("progress/flat_invoice"), codecs("flat_invoice.parquet")) == (
        {"ZSTD"},
        {"SNAPPY"},
    )


def test_null_and_repeated_ids_are_all_stored_and_the_known_ones_recorded(
    spark, tmp_path
):
    march = {
        "id": 1,
        "country": "SV",
        "order_id": 5,
        "create_date": "2025-03-15 12:00",
        "price_subtotal": 2,
    }
    odd = [
        {"order_id": 9, "price_subtotal": None, "loaded_at": "2025-06-01"},
        {"order_id": -3, "create_date": None},
    ]
    odd += [{}, {}, {"order_id": None, "create_date": "2025-04-15 12:00"}]
    raw = write_sources(
        tmp_path / "raw",
        pos_order_line=[march | change for change in odd],
        ledger_document=[make_ledger_document("PA", 1, [], day=None)],
    )
    assert_same_rows(
        dated_source_load(spark, raw, tmp_path),
        run_reference_sql("dated_source_load", raw),
    )
    recorded = StateFile(
        spark, f"{tmp_path}/dated_sources/pos_order_line.parquet/_monthly_ids"
    ).load()
    assert recorded["months"] == {
        "2025-03-01": [[5, 5], [9, 9]],
        "2025-04-01": [],
        "undated": [[-3, -3]],
    }


@pytest.mark.parametrize(
    "damage",
    [lambda rows: rows.where("id = 1"), lambda rows: rows.fillna(1, "price_subtotal")],
)
def test_a_staged_copy_with_other_rows_or_amounts_is_not_published(
    spark, tmp_path, monkeypatch, damage
):
    def hold_damaged(session, rows, folder, *options):
        staged = hold_batch(session, rows, folder, *options)
        # The damage is made up for this test.
        return damage(staged) if folder.endswith("pos_order_line") else staged

    monkeypatch.setattr(dated_tables, "hold_batch", hold_damaged)
    raw = write_sources(
        tmp_path / "raw",
        pos_order_line=[{"id": key, "country": "SV"} for key in (1, 2)],
    )
    with pytest.raises(Exception, match=ControlTotalError.__name__):
        dated_source_load(spark, raw, tmp_path)
    assert not (tmp_path / "dated_sources" / "pos_order_line.parquet").exists()


@pytest.mark.parametrize(
    ("cutoff_hour", "sales"), [(0, 1 + 10), (5, 10 + 100), (8, 100 + 1000)]
)
def test_another_cutoff_hour_reaches_into_the_neighbouring_dates(
    spark, edges, cutoff_hour, sales
):
    rows = report_rows(
        edges, replace(catalog.SV, cutoff_hour=cutoff_hour), [date(2025, 4, 1)]
    )
    assert values(rows.where("period = 'mtd' AND row_kind = 'store'"), "sales") == [
        (sales,)
    ]


@pytest.fixture(scope="module")
def edges(spark, tmp_path_factory) -> Sources:
    """Sales just before and after 05:00 at both ends of March, and order lines that are dated unlike their headers."""
    tills = Tills("SV").sell(1, at="2025-03-01 02:00").sell(10, at="2025-03-01 07:00")
    tills.sell(100, at="2025-04-01 02:00").sell(1000, at="2025-04-01 07:00")
    folder = tmp_path_factory.mktemp("edges")
    dated = [
        (1, "2023-07-09", "2025-03-09"),
        (20, None, "2025-03-09"),
        (300, "2025-03-09", None),
    ]
    order_lines = [
        {
            "invoice_status": "invoiced",
            "price_subtotal": amount,
            "date_order": ordered,
            "create_date": created,
        }
        for amount, ordered, created in dated
    ]
    return make_dated_sources(
        spark,
        write_sources(folder / "raw", sale_order_line=order_lines, **tills.tables()),
        folder,
    )
