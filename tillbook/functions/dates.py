"""Business dates and period titles. Timestamps are timezone-naive, so the session time zone has no effect."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, column
from tillbook.rules import CUTOFF_HOUR, RUN_HOUR

# Month names and period titles as they appear in the reports.
MONTH_NAMES = "ENERO FEBRERO MARZO ABRIL MAYO JUNIO JULIO AGOSTO SEPTIEMBRE OCTUBRE NOVIEMBRE DICIEMBRE"
PERIOD_TITLES = {"day": "INFORME FECHA A FECHA", "mtd": "INFORME ACUMULADO DEL 1 AL"}


def business_date(timestamp: ColumnOrName, cutoff_hour: int = CUTOFF_HOUR) -> Column:
    """Return the business date of ``timestamp``. Each business day starts at ``cutoff_hour``."""
    timestamp = column(timestamp)
    return (
        timestamp - F.expr(f"INTERVAL {cutoff_hour} HOURS")
        if cutoff_hour
        else timestamp
    ).cast("date")


def month_of(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def business_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month containing ``timestamp``'s business date."""
    return month_of(business_date(timestamp))


def load_month(loaded_at: ColumnOrName = "loaded_at") -> Column:
    """Return the first day of the calendar month in which a row was loaded into the data lake."""
    return month_of(column(loaded_at).cast("date"))


def is_in_dates(date_col: str, dates: Collection[date]) -> Column:
    """Build an ``isin`` filter for many dates as one SQL expression, avoiding a JVM call per date."""
    date_literals = ", ".join(f"DATE '{value}'" for value in sorted(dates))
    return F.expr(f"{date_col} IN ({date_literals})" if dates else "false")


def first_run_after(loaded_at: ColumnOrName) -> Column:
    """Return the date of the first daily run to include a row. A row loaded exactly at ``RUN_HOUR`` is included."""
    return F.date_add(
        business_date(column(loaded_at) - F.expr("INTERVAL 1 MICROSECOND"), RUN_HOUR), 1
    )


def is_loaded_on_time(
    day: ColumnOrName = "business_date", loaded_at: ColumnOrName = "loaded_at"
) -> Column:
    """Check whether a row was loaded in time for the run that reports its business day."""
    return first_run_after(loaded_at) <= F.date_add(day, 1)


def format_spanish_date(day: ColumnOrName) -> Column:
    """Format a date in Spanish for report titles, e.g. ``15 DE MARZO``."""
    month_name = F.split_part(F.lit(MONTH_NAMES), F.lit(" "), F.month(day))
    return F.concat(F.dayofmonth(day).cast("string"), F.lit(" DE "), month_name)


def format_period_title(period: str, end_date: ColumnOrName) -> Column:
    """Format the title of the ``day`` or ``mtd`` period ending on ``end_date``."""
    return F.concat(F.lit(f"{PERIOD_TITLES[period]} "), format_spanish_date(end_date))
