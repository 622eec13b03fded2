"""Run dates and their reporting periods. This module never reads the system clock.

A run reports on the previous day (``day``) and the month to date as of that day (``mtd``), so the run on
the 1st closes the previous month. Each period has a ``current`` side and a ``prior`` side one year earlier.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, timedelta
from typing import Literal, NamedTuple

# Default dates for jobs called without any. The CLI always requires explicit dates.
DEFAULT_RUN_DATE = date(2025, 3, 16)
DEFAULT_MONDAY = date(2025, 3, 17)
DEFAULT_MONTH_START = date(2025, 3, 1)
FIRST_RUN_DATE = date(2024, 1, 2)
LAST_RUN_DATE = date(2025, 7, 1)

ONE_DAY = timedelta(days=1)
MONDAY, FRIDAY, SUNDAY = 0, 4, 6

Period = Literal["day", "mtd"]
PERIODS: tuple[Period, ...] = ("day", "mtd")

CADENCES = {
    "daily": lambda day: True,
    "fri_sun": lambda day: day.weekday() in (FRIDAY, SUNDAY),
    "monday": lambda day: day.weekday() == MONDAY,
    "monthly": lambda day: day.day == 1,
}

# ``standard`` never reads past the reported day. The other rules reproduce the bounds of the legacy email
# reports, which read past it or misalign the prior period around a leap day; see ``_legacy_ends``.
WindowRule = Literal[
    "standard", "whole_month", "shifted_run", "through_run_date", "through_next_month"
]


class Span(NamedTuple):
    """The inclusive date range for one run date, period and side."""

    run_date: date
    period: Period
    side: Literal["current", "prior"]
    start: date
    end: date


def as_date(day: date | str) -> date:
    """Parse an ISO date string, or return a date unchanged."""
    return date.fromisoformat(day) if isinstance(day, str) else day


def dates_between(start: date, end: date) -> Iterator[date]:
    """Yield every date from ``start`` to ``end``, inclusive."""
    return (start + timedelta(days=offset) for offset in range((end - start).days + 1))


def run_dates(start: date | str, end: date | str, cadence: str = "daily") -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive, that match the cadence."""
    if cadence not in CADENCES:
        raise ValueError(
            f"unknown cadence {cadence!r}; choose from {', '.join(CADENCES)}"
        )
    return [
        day
        for day in dates_between(as_date(start), as_date(end))
        if CADENCES[cadence](day)
    ]


def year_earlier(day: date) -> date:
    """Return the same date in the previous year; February 29 becomes February 28."""
    return date(
        day.year - 1, day.month, 28 if (day.month, day.day) == (2, 29) else day.day
    )


def month_end(day: date) -> date:
    """Return the last day of the month."""
    return (day.replace(day=28) + timedelta(days=4)).replace(day=1) - ONE_DAY


def report_periods(
    run_date: date, period: Period, rule: WindowRule = "standard"
) -> tuple[Span, Span]:
    """Return the current and prior-year spans of a run's period. A full month is compared with a full month."""
    end = run_date - ONE_DAY
    start = end if period == "day" else end.replace(day=1)
    if rule != "standard":
        end, prior_end = _legacy_ends(run_date, period, rule)
    elif period == "mtd" and end == month_end(end):
        prior_end = month_end(year_earlier(end))
    else:
        prior_end = year_earlier(end)
    return (
        Span(run_date, period, "current", start, end),
        Span(run_date, period, "prior", year_earlier(start), prior_end),
    )


def _legacy_ends(run_date: date, period: Period, rule: WindowRule) -> tuple[date, date]:
    yesterday = run_date - ONE_DAY
    day_end, mtd_end = {
        "whole_month": (yesterday, month_end(yesterday)),
        "shifted_run": (yesterday, yesterday),
        "through_run_date": (run_date, run_date),
        "through_next_month": (run_date, month_end(yesterday) + ONE_DAY),
    }[rule]
    end = day_end if period == "day" else mtd_end
    if rule in ("shifted_run", "through_run_date"):
        return end, year_earlier(run_date) - ONE_DAY
    return end, year_earlier(end)


class Calendar:
    """The reporting spans for a set of runs. Its size depends only on the number of run dates, not on the data."""

    def __init__(
        self,
        dates: Iterable[date],
        *,
        periods: Sequence[Period] = PERIODS,
        with_prior: bool = False,
        rule: WindowRule = "standard",
    ):
        self.rule = rule
        self.spans = [
            span
            for run_date in sorted(set(dates))
            for period in periods
            for span in report_periods(run_date, period, rule)
            if with_prior or span.side == "current"
        ]

    def days(self) -> Iterator[tuple[date, Span]]:
        """Yield a (date, span) pair for every date in every span."""
        return (
            (day, span)
            for span in self.spans
            for day in dates_between(span.start, span.end)
        )

    def overlap(self) -> int:
        """Return the maximum number of spans that overlap on any one date."""
        return max(Counter(day for day, _ in self.days()).values(), default=0)

    def ranges(self) -> list[tuple[date, date]]:
        """Merge the spans into the minimal set of inclusive date ranges that a scan must read."""
        merged: list[tuple[date, date]] = []
        for start, end in sorted(
            (span.start, span.end) for span in self.spans if span.start <= span.end
        ):
            if merged and start <= merged[-1][1] + ONE_DAY:
                merged[-1] = (merged[-1][0], max(merged[-1][1], end))
            else:
                merged.append((start, end))
        return merged
