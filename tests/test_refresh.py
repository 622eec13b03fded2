"""Tests for incremental refresh, which republishes only the daily reports made stale by newly loaded data."""

from collections import Counter, defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    Tills,
    list_data_files,
    make_ledger_document,
    make_journal_entry,
    run_reference_sql,
    make_rate_feed_row,
    parse_html_tables,
    rows_read,
    values,
    write_sources,
)
from tillbook import reports
from tillbook.plans import catalog
from tillbook.plans.calendar import PERIODS, run_dates
from tillbook.reports import revisions
from tillbook.reports.refresh import ReportRefresher
from tillbook.reports.revisions import RevisionStore
from tillbook.reports.rows import report_rows
from tillbook.reports.staleness import get_sources_as_of
from tillbook.session import map_concurrently
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.tables import Sources

CUTOFF = datetime(2025, 3, 15, 20)
LATE = "2025-03-20"
DATES = run_dates("2025-03-13", "2025-03-16")


@pytest.fixture
def refresh(spark, tmp_path):
    """Return a helper that refreshes the given reports from the sources in ``tmp_path / "in"`` and returns the summary."""

    def run_refresh(*specs, cutoff: datetime | None = None, dates=DATES):
        refresher = ReportRefresher(spark, str(tmp_path / "out"), specs)
        return refresher.summary(
            refresher.refresh(Sources(spark, tmp_path / "in"), dates, cutoff), dates
        )

    return run_refresh


@pytest.fixture
def computed(monkeypatch) -> dict[str, list[int]]:
    """Spy on ``report_rows``, recording the run dates (as days of the month) of the latest call for each report."""
    days_by_report = {}

    def spy_report_rows(sources, spec, dates, rates):
        days_by_report[spec.name] = [run_date.day for run_date in dates]
        return report_rows(sources, spec, dates, rates)

    monkeypatch.setattr(revisions, "report_rows", spy_report_rows)
    return days_by_report


def test_late_arriving_line_corrects_only_its_day_and_rest_of_month(
    spark, tmp_path, refresh, computed
):
    pos_data = (
        Tills("SV").sell(10, at="2025-03-12 12:00").sell(20, at="2025-03-14 12:00")
    )
    pos_data.sell(5, at="2025-03-14 13:00", loaded_at=LATE).sell(
        1, at="2025-03-13 12:00", store=None, loaded_at=LATE
    )
    write_sources(tmp_path / "in", **pos_data.tables())
    refresh(catalog.SV, cutoff=CUTOFF)
    initial_files = list_data_files(tmp_path / "out")

    columns = (
        "run_date",
        "status",
        "revision",
        "day_sales",
        "mtd_sales",
        "old_mtd_sales",
    )
    summary = values(refresh(catalog.SV, dates=[*DATES, date(2025, 3, 17)]), *columns)
    assert [(run_date.day, *rest) for run_date, *rest in summary] == [
        (13, "kept", 1, 10, 10, 10),
        (14, "kept", 1, 0, 10, 10),
        (15, "corrected", 2, 25, 35, 30),
        (16, "corrected", 2, 0, 35, 30),
        (17, "new", 1, 0, 35, None),
    ]
    assert computed.pop("report_sv") == [14, 15, 16, 17] and initial_files < (
        files := list_data_files(tmp_path / "out")
    )

    revision_store = RevisionStore(spark, str(tmp_path / "out"), catalog.SV)
    run_date = date(2025, 3, 15)
    changes_df = (
        revision_store.changes([run_date])
        .where("store = 'A'")
        .selectExpr("period", "old.sales AS was", "new.sales")
    )
    assert values(changes_df) == [("day", 20, 25), ("mtd", 30, 35)]
    emails = [
        revision_store.documents({run_date: revision}).first().html
        for revision in (1, 2)
    ]
    assert [next(iter(parse_html_tables(html).values()))[1][2] for html in emails] == [
        "20.00",
        "25.00",
    ]
    assert revision_store.documents([date(2025, 3, 16)]).first().status == "empty"

    assert (
        values(refresh(catalog.SV, dates=[*DATES, date(2025, 3, 17)]), *columns)
        == summary
    )
    assert (
        values(refresh(catalog.SV, cutoff=CUTOFF), "status", "mtd_sales")
        == [("new", 10)] * 2 + [("new", 30)] * 2
    )
    assert not computed and list_data_files(tmp_path / "out") == files
    with pytest.raises(ValueError, match="have seen loads after"):
        refresh(catalog.SV, cutoff=datetime(2025, 3, 18))


def test_detects_late_arriving_orders_documents_and_prior_year_rows(
    tmp_path, refresh, computed
):
    pos_data = Tills("SV").sell(10, at="2025-03-14 12:00")
    pos_data.orders[0]["loaded_at"] = LATE
    invoice = {"store_name": "S", "store_departament": "Lima", "total_price": 5}
    write_sources(
        tmp_path / "in",
        **pos_data.tables(),
        ledger_document=[
            make_ledger_document(
                "PA", 1, [("401001", "T", 1, 70)], day="2025-01-05", loaded_at=LATE
            )
        ],
        journal_entry=[
            make_journal_entry("PA", 1, "13", [("401001", "T", 0, 70)], source=1)
        ],
        flat_invoice=[invoice | {"document_date": "2024-03-13", "loaded_at": LATE}],
    )
    specs = catalog.SV, catalog.PA, catalog.PE, catalog.CR
    refresh(*specs, cutoff=CUTOFF)
    computed.clear()
    corrected_counts = values(
        refresh(*specs).where("status = 'corrected'").groupBy("report").count()
    )
    assert computed == {
        "report_sv": [15, 16],
        "report_pa": [16],
        "report_pe": [14, 15, 16],
    }
    assert corrected_counts == [("report_pa", 1), ("report_pe", 3), ("report_sv", 2)]


def test_detects_new_files_regardless_of_load_time_and_skips_processed_files(
    spark, tmp_path, refresh, computed
):
    invoice = {"store_name": "S", "total_price": 1, "document_date": "2025-03-12"}
    write_sources(tmp_path / "in", flat_invoice=[invoice] * 5_000)
    refresh(catalog.PE)
    with rows_read(spark) as rows_per_stage:
        refresh(catalog.PE)
    assert sum(rows_per_stage) < 100

    rate = make_rate_feed_row("2025-03-13", '{"rates": {"PEN": 4}}')
    write_sources(
        tmp_path / "in",
        1,
        flat_invoice=[invoice | {"document_date": "2025-03-15"}],
        fx_rate=[rate],
    )
    assert [
        revision for _, revision in values(refresh(catalog.PE), "run_date", "revision")
    ] == [2, 1, 1, 2]
    assert computed == {"report_pe": [13, 16]}


def test_interrupted_refresh_is_atomic_per_report_and_resumes_without_duplicates(
    spark, tmp_path, refresh, monkeypatch
):
    invoice = {
        "store_name": "S",
        "total_price": 5,
        "document_date": "2025-03-15",
        "loaded_at": LATE,
    }
    write_sources(
        tmp_path / "in",
        flat_invoice=[invoice],
        **Tills("SV").sell(1).sell(2, loaded_at=LATE).tables(),
    )
    refresh(catalog.SV, catalog.PE, cutoff=CUTOFF, dates=DATES[-1:])
    original_write = RevisionStore._write

    def fail_on_sv_documents(
        revision_store: RevisionStore, dataset: str, *args
    ) -> None:
        if (revision_store.spec, dataset) == (catalog.SV, "documents"):
            raise InterruptedError
        original_write(revision_store, dataset, *args)

    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(RevisionStore, "_write", fail_on_sv_documents)
        refresh(catalog.SV, catalog.PE, dates=DATES[-1:])
    assert set(
        values(
            RevisionStore(spark, str(tmp_path / "out"), catalog.SV).rows(DATES[-1:]),
            "sales",
        )
    ) == {(1,)}
    resumed_df = refresh(catalog.SV, catalog.PE, dates=DATES[-1:])
    assert values(resumed_df, "status", "revision", "day_sales") == [
        ("corrected", 2, 3),
        ("corrected", 2, 5),
    ]


def test_all_daily_reports_match_full_recompute_at_both_cutoffs(
    spark, tmp_path, hostile_dir
):
    start_date = date(2025, 2, 27)
    end_date = date(2025, 3, 18)
    summary = reports.stale_report_refresh(
        spark, hostile_dir, tmp_path, start_date, last=end_date
    ).collect()

    def recompute_report(case: tuple) -> dict[date, list]:
        spec, cutoff = case
        df = report_rows(
            get_sources_as_of(Sources(spark, hostile_dir), cutoff),
            spec,
            run_dates(start_date, end_date),
        )
        rows_by_date = defaultdict(list)
        for row in df.drop(
            *(
                name
                for name in df.columns
                if spec == catalog.VE and name.endswith("_ly")
            )
        ).collect():
            rows_by_date[row.run_date].append(row)
        return rows_by_date

    def summarize_sales(rows: list) -> tuple:
        sales = [
            [
                row.sales
                for row in rows
                if (row.period, row.row_kind) == (period, "store")
            ]
            for period in PERIODS
        ]
        return *map(len, sales), *map(sum, sales)

    cases = [
        (spec, cutoff)
        for spec in catalog.SCHEDULE["daily"]
        for cutoff in (CUTOFF, None)
    ]
    recomputed = dict(zip(cases, map_concurrently(spark, recompute_report, cases)))
    assert len(summary) == 9 * 20 and {row.status for row in summary} == {
        "new",
        "corrected",
        "kept",
    }
    for report, run_date, *actual in summary:
        old, new = (
            recomputed[catalog.REPORTS[report], cutoff][run_date]
            for cutoff in (CUTOFF, None)
        )
        if run_date > date(2025, 3, 16):
            assert actual == ["new", 1, *summarize_sales(new), None, None]
        else:
            status_and_revision = (
                ["kept", 1] if Counter(old) == Counter(new) else ["corrected", 2]
            )
            assert actual == [
                *status_and_revision,
                *summarize_sales(new),
                *summarize_sales(old)[2:],
            ]


def test_full_history_refresh_matches_reference_sql_for_one_run_date(
    spark, tmp_path, sample_dir
):
    summary = reports.stale_report_refresh(spark, sample_dir).collect()
    assert len({row[:2] for row in summary}) == len(summary) == 9 * 547
    for table in SCHEMAS:
        cutoff_filter = (
            [("loaded_at", "<=", CUTOFF)]
            if "loaded_at" in SCHEMAS[table].names
            else None
        )
        pq.write_table(
            pq.read_table(f"{sample_dir}/{table}.parquet", filters=cutoff_filter),
            tmp_path / f"{table}.parquet",
        )

    def get_period_sales(rows: list[dict], period: str) -> list:
        return [
            row["sales"]
            for row in rows
            if row["period"] == period and row.get("row_kind") != "total"
        ]

    for row in (row for row in summary if row.run_date == date(2025, 3, 16)):
        old, new = (
            run_reference_sql(row.report, source_dir).to_pylist()
            for source_dir in (str(tmp_path), sample_dir)
        )
        assert row.status == (
            "kept" if sorted(map(str, old)) == sorted(map(str, new)) else "corrected"
        )
        amounts = [
            get_period_sales(rows, period) for rows in (new, old) for period in PERIODS
        ]
        assert row[4:] == (*map(len, amounts[:2]), *map(sum, amounts))
