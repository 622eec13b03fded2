"""Tests that the delivery audit detects missing emails and emails with outdated figures."""

from datetime import date, datetime

import pytest

from tests.support import (
    Tills,
    list_data_files,
    make_rate_feed_row,
    values,
    write_sources,
)
from tillbook.plans import catalog
from tillbook.reports import audit_deliveries, scheduled_run
from tillbook.reports.deliveries import Deliveries
from tillbook.reports.outbox import Outbox
from tillbook.reports.runs import deliver_pending
from tillbook.sources.tables import Sources

SUNDAY_RUN_DATES = [date(2025, 3, 16)]


def test_late_arriving_data_marks_only_affected_deliveries_outdated(spark, tmp_path):
    pos_data = (
        Tills("SV")
        .sell(100, loaded_at="2025-03-16 13:00")
        .sell(900, loaded_at="2025-03-16 13:01")
    )
    source_dir = write_sources(tmp_path / "in", **pos_data.tables())
    output_dir = tmp_path / "out"
    scheduled_run(
        spark,
        source_dir,
        output_dir,
        SUNDAY_RUN_DATES,
        cutoff=datetime(2025, 3, 16, 13),
    )
    # A missing exchange rate also arrives late. It clears Peru's warning but leaves Mexico's no-sales notice unchanged.
    write_sources(
        tmp_path / "in",
        1,
        fx_rate=[make_rate_feed_row("2025-03-16", '{"rates": {"PEN": 4, "MXN": 20}}')],
    )
    files_before = list_data_files(output_dir)

    audit_df = audit_deliveries(spark, source_dir, output_dir, SUNDAY_RUN_DATES)
    findings = values(
        audit_df,
        "finding",
        "country",
        "cadence",
        "sent_status",
        "status",
        "sent_mtd_sales",
        "mtd_change",
    )
    assert [row[0] for row in findings] == ["current"] * 14 + ["outdated"] * 4
    assert [row[1:] for row in findings[14:]] == [
        ("PE", "daily", "no_rate", "ok", 0, 0),
        ("PE", "fri_sun", "no_rate", "ok", 0, 0),
        ("SV", "daily", "ok", "ok", 100, 900),
        ("SV", "fri_sun", "ok", "ok", 100, 900),
    ]
    assert list_data_files(output_dir) == files_before


def test_distinguishes_missing_failed_and_unwritten_deliveries(
    spark, empty_dir, tmp_path, monkeypatch
):
    daily_reports = {
        due.spec.country: due
        for due in catalog.due_reports(SUNDAY_RUN_DATES)
        if due.cadence == "daily"
    }
    Deliveries(spark, str(tmp_path)).report_failure(
        [daily_reports["MX"]], "made-up failure"
    )
    monkeypatch.setattr(Deliveries, "_write_files", lambda *args: None)
    deliver_pending(
        Outbox(spark, tmp_path), Sources(spark, empty_dir), [daily_reports["SV"]]
    )

    findings = values(
        audit_deliveries(spark, empty_dir, tmp_path, SUNDAY_RUN_DATES),
        "finding",
        "country",
        "cadence",
    )
    assert [row for row in findings if row[0] != "missing"] == [
        ("failed", "MX", "daily"),
        ("unwritten", "SV", "daily"),
    ]
    assert len(findings) == 18


def test_rejects_empty_run_dates(spark, empty_dir):
    with pytest.raises(ValueError, match="run date"):
        audit_deliveries(spark, empty_dir, run_dates=[])
