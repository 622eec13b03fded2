"""Aggregate dated lines into daily and month-to-date totals, for a single run date or a multi-year backfill."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import any_of
from tillbook.functions.dates import business_date, month_of
from tillbook.operators.frames import MEASURES, sum_by, sum_with_invoices
from tillbook.operators.literals import literal_table
from tillbook.plans.calendar import ONE_DAY, Calendar

RUN_PERIOD_KEYS = ("run_date", "period")
RUN_SIDE_KEYS = (*RUN_PERIOD_KEYS, "side")

# Replicating a line up to this many times is cheaper than the extra shuffles that running totals need.
MAX_LINE_COPIES = 8


def is_within_calendar(
    timestamp_col: str, calendar: Calendar, cutoff_hour: int = 0
) -> Column:
    """Build a predicate for timestamps that fall on one of the calendar's days, each starting at ``cutoff_hour``.

    It uses half-open ranges on the raw column so that it can be pushed down to the scan.
    """
    return any_of(
        F.expr(
            f"{timestamp_col} >= TIMESTAMP_NTZ '{start} {cutoff_hour}:00' AND "
            f"{timestamp_col} < TIMESTAMP_NTZ '{end + ONE_DAY} {cutoff_hour}:00'"
        )
        for start, end in calendar.ranges()
    )


def with_business_date(
    lines_df: DataFrame,
    timestamp_col: str,
    calendar: Calendar | None,
    cutoff_hour: int = 0,
) -> DataFrame:
    """Add ``business_date`` and, if a calendar is given, filter to its dates."""
    if calendar is not None:
        lines_df = lines_df.where(
            is_within_calendar(timestamp_col, calendar, cutoff_hour)
        )
    return lines_df.withColumn(
        "business_date", business_date(timestamp_col, cutoff_hour)
    )


def filter_to_calendar(lines_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Filter to the calendar's dates using a stored ``business_date`` column of type date."""
    return lines_df.where(
        any_of(
            F.expr(f"business_date BETWEEN DATE '{start}' AND DATE '{end}'")
            for start, end in calendar.ranges()
        )
    )


def period_totals(
    lines_df: DataFrame,
    calendar: Calendar,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    *,
    invoices: bool = False,
    document_unit_places: int | None = None,
) -> DataFrame:
    """Sum the measures per ``run_date``, ``period``, ``side`` and key, for every span that has lines.

    If ``invoices`` is set, the result has the measure columns of ``sum_with_invoices`` instead.

    All spans are computed in one pass over ``lines_df``. With few runs, each line is replicated per span. With
    many, a line would be replicated for each later day of its month, so running totals are used instead.
    """
    spark = lines_df.sparkSession
    if calendar.rule == "standard" and calendar.overlap() > MAX_LINE_COPIES:
        spans_df = literal_table(
            spark,
            [
                (span.run_date, span.period, span.side, span.end)
                for span in calendar.spans
            ],
            "run_date date, period string, side string, end_date date",
        )
        totals = running_totals(
            lines_df,
            keys,
            measures,
            invoices=invoices,
            document_unit_places=document_unit_places,
        )
        return totals.join(F.broadcast(spans_df), ["period", "end_date"]).drop(
            "end_date"
        )

    span_days_df = literal_table(
        spark,
        [(day, span.run_date, span.period, span.side) for day, span in calendar.days()],
        "business_date date, run_date date, period string, side string",
    )
    replicated_df = lines_df.join(F.broadcast(span_days_df), "business_date")
    if invoices:
        return sum_with_invoices(
            replicated_df, [*RUN_SIDE_KEYS, *keys], document_unit_places
        )
    return sum_by(replicated_df, [*RUN_SIDE_KEYS, *keys], measures)


def running_totals(
    lines_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    *,
    invoices: bool = False,
    document_unit_places: int | None = None,
) -> DataFrame:
    """Sum the measures per key for every ``period`` (day, mtd) and ``end_date`` that has lines.

    Month-to-date totals are forward-filled over days without lines, through the end of the month. Each
    window partition covers one key and month, so it has at most 31 rows.
    """
    if invoices:
        daily_df = _daily_totals_with_deltas(lines_df, keys, document_unit_places)
        delta_cols = {
            "sales": "sales",
            "units": "units_step",
            "line_count": "line_count",
            "invoices": "new_docs",
        }
    else:
        daily_df = sum_by(lines_df, [*keys, "business_date"], measures)
        delta_cols = {name: name for name in measures}

    month_window = _month_window(keys)
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("business_date").over(month_window), 1),
        F.last_day("business_date"),
    )
    periods_df = daily_df.select(
        *keys,
        "business_date",
        F.create_map(
            F.lit("day"),
            F.struct(F.col("business_date").alias("until"), *delta_cols),
            F.lit("mtd"),
            F.struct(
                fill_end_date.alias("until"),
                *(
                    F.sum(delta_col).over(month_window).alias(name)
                    for name, delta_col in delta_cols.items()
                ),
            ),
        ).alias("periods"),
    )
    return periods_df.selectExpr(
        *keys, "business_date", "explode(periods) AS (period, totals)"
    ).selectExpr(
        *keys,
        "period",
        "explode(sequence(business_date, totals.until)) AS end_date",
        *(f"totals.{name}" for name in delta_cols),
    )


def _daily_totals_with_deltas(
    lines_df: DataFrame, keys: Sequence[str], unit_places: int | None
) -> DataFrame:
    """Return daily totals, plus each day's increment to the month-to-date invoices and units.

    Neither is additive across days when a document has lines on several days: the document counts
    only on its first day, and rounding applies to its cumulative units.
    """

    def round_units(units: Column) -> Column:
        return units if unit_places is None else F.round(units, unit_places)

    document_window = _month_window([*keys, "doc"])
    units = F.col("units")
    cumulative_units = F.sum("units").over(document_window)
    document_days_df = sum_by(lines_df, [*keys, "doc", "business_date"]).withColumns(
        {
            "units": round_units(units),
            "units_step": round_units(cumulative_units)
            - round_units(cumulative_units - units),
            "invoices": F.expr("int(doc IS NOT NULL)"),
            "new_docs": (F.count("doc").over(document_window) == 1).cast("int"),
        }
    )
    return sum_by(
        document_days_df,
        [*keys, "business_date"],
        [*MEASURES, "units_step", "invoices", "new_docs"],
    )


def _month_window(keys: Sequence[str]):
    return Window.partitionBy(*keys, month_of("business_date")).orderBy("business_date")


def side_by_side(
    totals: DataFrame, keys: Sequence[str | Column], measures: Sequence[str]
) -> DataFrame:
    """Pivot on ``side``, summing ``current`` rows into the measures and ``prior`` rows into ``<measure>_ly`` columns.

    This aligns two years without a join: keys from either year are kept, null keys match each other, and
    measures are null for a side with no rows.
    """
    return totals.groupBy(*keys).agg(
        *(
            F.expr(f"sum({name}) FILTER (WHERE side = 'current') AS {name}")
            for name in measures
        ),
        *(
            F.expr(f"sum({name}) FILTER (WHERE side = 'prior') AS {name}_ly")
            for name in measures
        ),
    )


def compare_with_prior_year(
    months: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Align each ``month`` with the same month of the prior year, using ``side_by_side``."""
    stacked_df = months.selectExpr(
        *keys,
        *measures,
        "stack(2, 'current', month, 'prior', add_months(month, 12)) AS (side, month)",
    )
    return side_by_side(stacked_df, [*keys, "month"], measures)
