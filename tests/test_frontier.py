"""Tests for the source load watermark and its handling of outlier load timestamps."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import Tills, list_data_files, rows_read, values, write_sources
from tillbook import reports, streaming
from tillbook.operators.literals import literal_table
from tillbook.sources.frontier import LoadWatermark
from tillbook.sources.tables import Sources
from tillbook.streaming import compacted
from tillbook.streaming.closing import DailyFeed

OUTLIER_DATE = "2035-01-01"
MARCH_DATES = ["2025-03-14", "2025-03-15", "2025-03-16"]


@pytest.mark.parametrize(
    ("loads", "as_of", "next_run"),
    [
        ([(1, "2025-03-16 13:00"), (2, "2025-03-16 13:00")], None, "2025-03-16"),
        (
            [(1, "2025-03-16 13:00:00.000001"), (2, "2025-03-16 13:00:00.000001")],
            None,
            "2025-03-17",
        ),
        (
            [
                (1, "2025-03-16 09:00"),
                (2, OUTLIER_DATE),
                (2, OUTLIER_DATE),
                (2, OUTLIER_DATE),
            ],
            None,
            "2025-03-16",
        ),
        (
            [
                (1, "2025-03-16 08:00"),
                (2, "2025-03-16 09:00"),
                (3, OUTLIER_DATE),
                (4, OUTLIER_DATE),
            ],
            "2025-03-20",
            "2025-03-16",
        ),
        (
            list(enumerate(["2025-03-16", "2025-03-16 13:30"] * 2)),
            "2025-03-16 13:00",
            "2025-03-16",
        ),
        ([(1, OUTLIER_DATE)], None, "0001-01-01"),
        ([], None, "0001-01-01"),
    ],
    ids=[
        "on the hour",
        "just after",
        "copies of a stray",
        "strays after as_of",
        "as_of itself",
        "one row",
        "no rows",
    ],
)
def test_next_run_date(spark, loads, as_of, next_run):
    rows = [(key, datetime.fromisoformat(loaded_at)) for key, loaded_at in loads]
    watermark = LoadWatermark.of(
        literal_table(spark, rows, "id bigint, loaded_at timestamp_ntz"), "id"
    )
    as_of = as_of and datetime.fromisoformat(as_of)
    assert (
        str(watermark.next_run(as_of))
        == str(watermark.trimmed(as_of).next_run(as_of))
        == next_run
    )


def make_load_frontier(*days: str) -> LoadWatermark:
    """Build a watermark from two rows per day, each loaded in the hour after 15:00."""
    epoch_hours = (
        (datetime.fromisoformat(day) - datetime(1970, 1, 1)) // timedelta(hours=1) + 15
        for day in days
    )
    return LoadWatermark((hour, row_id) for hour in epoch_hours for row_id in (1, 2))


@pytest.mark.parametrize(
    ("days", "passed"),
    [
        (["2025-03-16", OUTLIER_DATE], "2025-03-16"),
        (
            [*MARCH_DATES, "2027-05-01", OUTLIER_DATE, "2035-01-02", "9999-12-31"],
            "2025-03-16",
        ),
        (["1970-01-01", *MARCH_DATES], "2025-03-16"),
        ([*MARCH_DATES, "2025-08-01", "2025-08-02"], "2025-03-16"),
        ([*MARCH_DATES, "2025-08-01", "2025-08-02", "2025-08-03"], "2025-08-03"),
        (["2025-01-01", "2025-02-01"], "2025-02-01"),
    ],
    ids=[
        "a wrong file",
        "many wrong files",
        "a reset clock",
        "just after an outage",
        "recovered",
        "monthly loads",
    ],
)
def test_watermark_advances_past_gap_only_after_sustained_loads(days, passed):
    assert make_load_frontier(*days).passed() == datetime.fromisoformat(
        f"{passed} 15:00"
    )


def test_as_of_time_advances_watermark_to_first_load_after_outage():
    assert make_load_frontier(*MARCH_DATES, "2025-08-01", OUTLIER_DATE).passed(
        datetime(2025, 8, 2)
    ) == datetime(2025, 8, 1, 15)


@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 12), st.integers(0, 60), st.integers(0, 1)),
            max_size=4,
        )
    )
)
def test_trimming_after_each_batch_preserves_watermark(batches):
    untrimmed = trimmed = LoadWatermark()
    for batch in batches:
        batch_watermark = LoadWatermark(
            (month * 30 * 24 + hour, row_id) for month, hour, row_id in batch
        )
        untrimmed = untrimmed | batch_watermark
        trimmed = (trimmed | batch_watermark).trimmed()
        assert trimmed.passed() == untrimmed.passed()


def arriving(tmp_path, pos_data: Tills):
    """Write the sources without order lines, and return a function that appends a slice of the lines as a new file."""
    write_sources(tmp_path / "in", **(pos_data.tables() | {"pos_order_line": []}))
    return lambda start, end: write_sources(
        tmp_path / "in", end, pos_order_line=pos_data.lines[start:end]
    )


def test_single_outlier_load_timestamp_does_not_close_day(spark, tmp_path):
    pos_data = (
        Tills("SV")
        .sell(100, loaded_at="2025-03-15 12:01")
        .sell(7, loaded_at=OUTLIER_DATE)
    )
    pos_data.sell(900, loaded_at="2025-03-15 18:00").sell(
        1, at="2025-03-16 14:00", loaded_at="2025-03-16 14:00"
    )
    append_lines = arriving(tmp_path, pos_data)
    assert streaming.incremental_daily_sales(
        spark, append_lines(0, 2), tmp_path
    ).isEmpty()
    assert values(
        streaming.incremental_daily_sales(spark, append_lines(2, 4), tmp_path), "sales"
    ) == [(1_000,)]


def test_file_with_clock_skew_does_not_close_day_or_finalize_report(spark, tmp_path):
    pos_data = Tills("SV").sell(100, loaded_at="2025-03-15 12:01")
    for hour in range(20):
        pos_data.sell(7, loaded_at=f"{OUTLIER_DATE} {hour:02}:30")
    pos_data.sell(900, loaded_at="2025-03-15 18:00").sell(
        1, at=None, loaded_at="2025-03-16 14:00"
    )
    append_lines = arriving(tmp_path, pos_data)
    assert streaming.incremental_daily_sales(
        spark, source_dir := append_lines(0, 21), tmp_path
    ).isEmpty()
    assert values(
        reports.report_archive_rerun(spark, source_dir, tmp_path), "sales"
    ) == [(100,)]
    assert values(
        streaming.incremental_daily_sales(spark, append_lines(21, 23), tmp_path),
        "sales",
    ) == [(1_000,)]
    assert values(
        reports.report_archive_rerun(spark, source_dir, tmp_path), "sales"
    ) == [(1_000,)]


def test_daily_feed_compacts_batch_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compacted, "SLOTS_PER_TIER", 1)
    pos_data = Tills("SV")
    for _ in range(8):
        pos_data.sell(10, loaded_at="2025-03-15 13:00").sell(1, loaded_at="2025-03-17")
    append_lines = arriving(tmp_path, pos_data)
    (source_dir,) = {append_lines(start, start + 2) for start in range(0, 16, 2)}
    closed_days_df = streaming.incremental_daily_sales(
        spark, source_dir, tmp_path, files_per_batch=1
    )
    assert values(closed_days_df, "sales", "invoices") == [(80, 8)]
    feed_dir = tmp_path / "incremental_daily_sales"
    assert (
        values(
            DailyFeed(Sources(spark, source_dir), str(feed_dir)).set_aside(), "reason"
        )
        == [("late",)] * 8
    )
    assert [
        len(list_data_files(feed_dir / subdir))
        for subdir in ("open_orders", "set_aside", "closed_days")
    ] == [4, 4, 1]


def test_open_monday_report_is_refreshed_until_watermark_passes_run_time(
    spark, tmp_path
):
    sunday = {"at": "2025-03-16 12:00"}
    pos_data = (
        Tills("SV")
        .sell(100, **sunday, loaded_at="2025-03-16 12:01")
        .sell(7, at=None, loaded_at=OUTLIER_DATE)
    )
    pos_data.sell(900, **sunday, loaded_at="2025-03-16 18:00").sell(
        5, **sunday, loaded_at="2025-03-17 14:00"
    )
    pos_data.sell(60, **sunday, loaded_at="2025-03-20")
    append_lines = arriving(tmp_path, pos_data)

    def rerun_archive(source_dir: str, **options) -> list[tuple]:
        return values(
            reports.report_archive_rerun(spark, source_dir, tmp_path, **options),
            "revision",
            "sales",
        )

    assert rerun_archive(append_lines(0, 2)) == [(2, 100)]
    assert rerun_archive(append_lines(2, 3)) == [(2, 1_000)]
    assert rerun_archive(append_lines(3, 4)) == [(2, 1_005)]
    assert rerun_archive(source_dir := append_lines(4, 5)) == [(2, 1_005)]
    assert rerun_archive(source_dir, revision=3) == [(3, 1_065)]


def test_archive_rerun_does_not_rescan_historical_lines(spark, tmp_path):
    pos_data = Tills("SV").sell(1, at="2025-01-07 12:00", loaded_at="2025-01-07 13:00")
    pos_data.sell(2, loaded_at="2025-03-15 13:00").sell(
        3, loaded_at="2025-03-15 14:00"
    ).sell(4, loaded_at="2025-03-16")
    tables = pos_data.tables() | {
        "pos_order_line": pos_data.lines[:1] * 5_000 + pos_data.lines[1:3]
    }
    source_dir = write_sources(tmp_path / "in", **tables)
    reports.report_archive_rerun(spark, source_dir, tmp_path)
    write_sources(tmp_path / "in", 1, pos_order_line=pos_data.lines[3:])
    with rows_read(spark) as rows_per_stage:
        archive_df = reports.report_archive_rerun(spark, source_dir, tmp_path)
    assert sum(rows_per_stage) < 100 and values(archive_df, "sales") == [(9,), (5_000,)]


def test_backfill_computes_watermark_once_per_table(spark, tmp_path, monkeypatch):
    key_columns = []
    compute_watermark = LoadWatermark.of
    monkeypatch.setattr(
        LoadWatermark,
        "of",
        lambda df, key: key_columns.append(key) or compute_watermark(df, key),
    )
    pos_data = (
        Tills("SV")
        .sell(100, loaded_at="2025-03-15 13:00")
        .sell(7, at=None, loaded_at=OUTLIER_DATE)
    )
    append_lines = arriving(tmp_path, pos_data.sell(900, loaded_at="2025-03-16"))
    run_date = date(2025, 4, 1)
    reports.backfill_reports(spark, append_lines(0, 2), tmp_path, run_date, run_date)
    # Five of the eight reports share the POS order line watermark; that table and the transaction log are keyed by id.
    assert sorted(key_columns) == ["doc_entry", "id", "id", "trans_id"]

    rerun_df = reports.backfill_reports(
        spark, append_lines(2, 3), tmp_path, run_date, run_date, report="report_sv"
    )
    assert values(rerun_df.where("row_kind = 'store'"), "sales") == [(1_000,)]
