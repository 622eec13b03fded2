"""A table's load watermark, which determines whether a day or a run is closed.

The maximum ``loaded_at`` is not a safe watermark, because a single row with a bad timestamp would permanently close
every day. The watermark passes an hour boundary only when two distinct rows were loaded after it.

However, a loader with a wrong clock affects whole files, and a large table accumulates outliers over the years. So the
watermark also does not advance across a long gap until loads have continued for several days after it, as they do after
a real outage. A caller that knows the current time can pass ``as_of`` instead: all loads before it are trusted, and the
watermark never advances past it.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.rules import RUN_HOUR

# Load dates at most this many days apart belong to the same period; long enough for a table that is loaded monthly.
MAX_LOAD_GAP_DAYS = 45
# A period with loads on at least this many dates is trusted, regardless of the gap before it.
MIN_SUSTAINED_DATES = 3

_EPOCH = datetime(1970, 1, 1)
_HOUR = timedelta(hours=1)


class LoadWatermark:
    """A watermark derived from ``witnesses``: up to two (epoch hour, row hash) samples for each hour with loads.

    The state grows with elapsed time rather than row count. Watermarks of several batches can be merged with ``|``.
    """

    def __init__(self, witnesses: Iterable[Iterable[int]] = ()):
        self.witnesses = sorted(set(map(tuple, witnesses)))

    @classmethod
    def of(cls, df: DataFrame, key: str) -> Self:
        """Compute the watermark of ``df``. Rows with the same ``key`` and ``loaded_at`` are duplicates and count once."""
        hashed_df = df.where("loaded_at IS NOT NULL").selectExpr(
            "loaded_at - INTERVAL 1 MICROSECOND AS before",
            f"xxhash64(loaded_at, {key}) AS witness",
        )
        by_hour = hashed_df.groupBy(
            F.expr("unix_date(date(before)) * 24L + hour(before)")
        )
        hourly_samples = by_hour.agg(F.min("witness"), F.max("witness")).collect()
        return cls(
            (hour, row_hash)
            for hour, *row_hashes in hourly_samples
            for row_hash in row_hashes
        )

    def __or__(self, other: Self) -> Self:
        return type(self)(self.witnesses + other.witnesses)

    def passed(self, as_of: datetime | None = None) -> datetime | None:
        """Return the latest hour boundary that loads have passed, if any. Hours at or after ``as_of`` are ignored."""
        hour = self._passed_hour(as_of)
        return None if hour is None else _EPOCH + hour * _HOUR

    def next_run(self, as_of: datetime | None = None) -> date:
        """Return the date of the first daily run that is still open. Earlier runs are closed."""
        watermark = self.passed(as_of)
        return (watermark + (24 - RUN_HOUR) * _HOUR).date() if watermark else date.min

    def trimmed(self, as_of: datetime | None = None) -> Self:
        """Compact the samples before the watermark to one per date and return the result."""
        if (watermark_hour := self._passed_hour(as_of)) is None:
            return self
        sample_by_date = {
            hour // 24: (hour, row_hash)
            for hour, row_hash in self.witnesses
            if hour < watermark_hour
        }
        return type(self)(
            [
                *sample_by_date.values(),
                *(sample for sample in self.witnesses if sample[0] >= watermark_hour),
            ]
        )

    def _passed_hour(self, as_of: datetime | None) -> int | None:
        hours = [
            hour
            for hour, _ in self.witnesses
            if as_of is None or hour * _HOUR < as_of - _EPOCH
        ]
        if len(hours) < 2:
            return None
        if as_of is not None:
            return hours[-2]
        last_date = _last_plausible_load_date(sorted({hour // 24 for hour in hours}))
        return max(hour for hour in hours[:-1] if hour // 24 <= last_date)


def _last_plausible_load_date(dates: list[int]) -> int:
    """Return the last date of the latest sustained load period, falling back to the first period with the most dates."""
    periods = [dates[:1]]
    for previous_day, day in pairwise(dates):
        if day - previous_day > MAX_LOAD_GAP_DAYS:
            periods.append([])
        periods[-1].append(day)
    sustained_periods = [
        period for period in periods if len(period) >= MIN_SUSTAINED_DATES
    ]
    return (sustained_periods[-1] if sustained_periods else max(periods, key=len))[-1]
