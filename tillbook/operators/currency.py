"""As-of exchange rate lookups and currency conversion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, column
from tillbook.functions.numbers import safe_divide


def join_rate_as_of(
    df: DataFrame, rates_df: DataFrame, currency_col: str, date_col: ColumnOrName
) -> DataFrame:
    """Join each row to the latest rate for its currency on or before ``date_col``.

    ``rates_df`` must have one row per currency and ``rate_date``. Rates are forward-filled to one row per
    day, which turns the range join into an equi-join on a table that grows only with the date range.
    Dates after the latest rate are clamped to its date. Rows without a rate are kept, with nulls.
    """
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy(currency_col).orderBy("rate_date")
    )
    max_rate_date = (
        rates_df.select("rate_date").orderBy(F.desc("rate_date")).limit(1).scalar()
    )
    daily_rates_df = (
        rates_df.withColumn(
            "last_day", F.coalesce(F.date_sub(next_rate_date, 1), max_rate_date)
        )
        .withColumn("rate_day", F.explode(F.sequence("rate_date", "last_day")))
        .drop("last_day")
    )
    rate_day = F.when(F.isnotnull(date_col), F.least(date_col, max_rate_date))
    return (
        df.withColumn("rate_day", rate_day)
        .join(daily_rates_df, [currency_col, "rate_day"], "left")
        .drop("rate_day")
    )


def join_rate_with_fallback(
    df: DataFrame, override_rates_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Override ``rate`` from ``override_rates_df`` (one row per key), flagging overrides in ``has_own_rate``."""
    return (
        df.join(
            override_rates_df.selectExpr(*join_keys, "rate AS own_rate"),
            list(join_keys),
            "left",
        )
        .withColumns(
            {
                "has_own_rate": F.isnotnull("own_rate"),
                "rate": F.coalesce("own_rate", "rate"),
            }
        )
        .drop("own_rate")
    )


def to_usd_at_feed_rate(amount: ColumnOrName, rate: ColumnOrName = "rate") -> Column:
    """Convert to USD at a rate in currency units per dollar, rounded to cents. Null if the rate is missing."""
    return safe_divide(amount, rate)


def to_usd_at_table_rate(amount: ColumnOrName, rate: ColumnOrName = "rate") -> Column:
    """Convert to USD at a rate in dollars per currency unit, rounded to cents. Null if the rate is missing."""
    return F.round(column(amount).cast("decimal(18,2)") * column(rate), 2)
