"""Tests for reporting periods, cadences and the report schedule."""

from collections import Counter
from datetime import date

import pytest

from tillbook.plans.calendar import Calendar, report_periods, run_dates
from tillbook.plans.catalog import REPORTS, SCHEDULE, due_reports


@pytest.mark.parametrize(
    ("run_date", "period", "rule", "current", "prior"),
    [
        (
            "2025-03-16",
            "day",
            "standard",
            "2025-03-15 2025-03-15",
            "2024-03-15 2024-03-15",
        ),
        (
            "2025-01-01",
            "mtd",
            "standard",
            "2024-12-01 2024-12-31",
            "2023-12-01 2023-12-31",
        ),
        (
            "2025-03-01",
            "day",
            "standard",
            "2025-02-28 2025-02-28",
            "2024-02-28 2024-02-28",
        ),
        (
            "2025-03-01",
            "mtd",
            "standard",
            "2025-02-01 2025-02-28",
            "2024-02-01 2024-02-29",
        ),
        (
            "2024-03-01",
            "day",
            "standard",
            "2024-02-29 2024-02-29",
            "2023-02-28 2023-02-28",
        ),
        (
            "2025-03-16",
            "mtd",
            "whole_month",
            "2025-03-01 2025-03-31",
            "2024-03-01 2024-03-31",
        ),
        (
            "2025-03-01",
            "day",
            "shifted_run",
            "2025-02-28 2025-02-28",
            "2024-02-28 2024-02-29",
        ),
        (
            "2024-02-29",
            "day",
            "shifted_run",
            "2024-02-28 2024-02-28",
            "2023-02-28 2023-02-27",
        ),
        (
            "2025-03-16",
            "day",
            "through_run_date",
            "2025-03-15 2025-03-16",
            "2024-03-15 2024-03-15",
        ),
        (
            "2025-03-16",
            "mtd",
            "through_next_month",
            "2025-03-01 2025-04-01",
            "2024-03-01 2024-04-01",
        ),
    ],
)
def test_period_bounds(run_date, period, rule, current, prior):
    date_ranges = report_periods(date.fromisoformat(run_date), period, rule)
    assert [f"{date_range.start} {date_range.end}" for date_range in date_ranges] == [
        current,
        prior,
    ]


def test_run_dates_follow_cadence():
    def get_run_days(cadence: str) -> list[int]:
        return [
            run_date.day for run_date in run_dates("2025-03-01", "2025-03-10", cadence)
        ]

    assert get_run_days("daily") == list(range(1, 11))
    assert get_run_days("fri_sun") == [2, 7, 9]
    assert get_run_days("monday") == [3, 10]
    assert get_run_days("monthly") == [1]
    with pytest.raises(ValueError, match="unknown cadence"):
        get_run_days("weekly")


def test_calendar_merges_scan_ranges():
    calendar = Calendar([date(2025, 3, 1), date(2025, 3, 16)], with_prior=True)
    assert calendar.ranges() == [
        (date(2024, 2, 1), date(2024, 3, 15)),
        (date(2025, 2, 1), date(2025, 3, 15)),
    ]
    assert calendar.overlap() == 2


def test_schedule_has_expected_report_counts():
    assert len(REPORTS) == 14
    assert sum(map(len, SCHEDULE.values())) == 29
    due_on_sunday_month_start = due_reports([date(2025, 6, 1)])
    assert Counter(report.cadence for report in due_on_sunday_month_start) == {
        "daily": 9,
        "fri_sun": 9,
        "monthly": 8,
    }
