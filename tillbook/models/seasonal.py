"""A multiplicative model of daily store sales: a store's weekday level times a calendar factor.

The calendar factor is the product of chain-wide effects. Each is fitted sequentially as the ratio of observed
sales to the sales expected from the preceding effects, and is shrunk toward 1 where data is sparse. Sales are
normalised by their country's average receipt line value, so that all currencies can be pooled. Fitting takes a
few aggregations, and the model is stored as two small tables.

A single fit covers multiple forecast ``origin`` dates, each using only the data through that date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.facts.pos import STORE_KEYS
from tillbook.functions.dates import month_of
from tillbook.operators.frames import sum_by, cast_to_schema
from tillbook.sources.sinks import read_table, write_table
from tillbook.storage import checkpoint

# Prior weight: an effect based on this many lines is shrunk halfway from its observed ratio toward 1.
SMOOTHING_LINES = 150
# Partition keys and prior weight for each effect. A given date occurs only once a year, so it needs more smoothing.
CALENDAR_EFFECTS = (
    ("weekday(business_date)", SMOOTHING_LINES),
    ("month(business_date)", SMOOTHING_LINES),
    ("day(business_date)", SMOOTHING_LINES),
    ("month(business_date), day(business_date)", 2 * SMOOTHING_LINES),
)
# Exponential decay: sales this many days before the origin get half weight in a store's level.
LEVEL_HALF_LIFE_DAYS = 120
HORIZON_DAYS = 31

_CALENDAR_SCHEMA = "origin date, business_date date, factor double"
_LEVELS_SCHEMA = "origin date, country string, store string, weekday int, level double"


class SeasonalModel:
    """Seasonal sales model persisted under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._calendar = f"{folder}/calendar"
        self._levels = f"{folder}/levels"

    def fit(self, store_days_df: DataFrame, origins: Sequence[date]) -> None:
        """Fit on ``sales`` and ``line_count`` per store and business date, and save the result."""
        history_df = checkpoint(_build_history(store_days_df, origins))
        calendar_df = write_table(
            cast_to_schema(_fit_calendar_factors(history_df), _CALENDAR_SCHEMA),
            self._calendar,
        )
        write_table(
            cast_to_schema(_fit_store_levels(history_df, calendar_df), _LEVELS_SCHEMA),
            self._levels,
        )

    def predict(self, store_days_df: DataFrame) -> DataFrame:
        """Add the saved model's ``forecast`` to store days up to ``HORIZON_DAYS`` after their ``origin``."""
        return (
            store_days_df.withColumn("weekday", F.weekday("business_date"))
            .join(
                read_table(self.spark, self._calendar, _CALENDAR_SCHEMA),
                ["origin", "business_date"],
                "left",
            )
            .join(
                read_table(self.spark, self._levels, _LEVELS_SCHEMA),
                ["origin", *STORE_KEYS, "weekday"],
                "left",
            )
            .withColumn("forecast", F.expr("level * factor"))
        )


def _build_history(store_days_df: DataFrame, origins: Sequence[date]) -> DataFrame:
    """Build the daily history through each origin for months in which a store had sales, zero-filling missing days.

    ``observed`` is daily sales divided by the average line value, and ``expected`` is the store's mean daily line count.
    """
    monthly_df = (
        store_days_df.withColumn(
            "origin", F.explode(F.lit(list(origins)).cast("array<date>"))
        )
        .where("business_date <= origin")
        .groupBy("origin", *STORE_KEYS, month_of("business_date").alias("month"))
        .agg(
            F.expr(
                "map_from_entries(collect_list((business_date, double(sales)))) AS daily_sales"
            ),
            F.expr("min(business_date) AS first_sale"),
            F.expr("sum(abs(sales)) AS turnover"),
            F.expr("sum(line_count) AS lines"),
        )
    )
    store_window = Window.partitionBy("origin", *STORE_KEYS)
    country_window = Window.partitionBy("origin", "country")
    avg_line_value = F.sum("turnover").over(country_window).cast("double") / F.sum(
        "lines"
    ).over(country_window)
    return (
        monthly_df.withColumn("line_value", avg_line_value)
        .withColumn(
            "first_day", F.greatest("month", F.min("first_sale").over(store_window))
        )
        .withColumn(
            "dates", F.expr("sequence(first_day, least(last_day(month), origin))")
        )
        .withColumn(
            "usual_lines",
            F.sum("lines").over(store_window)
            / F.sum(F.size("dates")).over(store_window),
        )
        .withColumn("business_date", F.explode("dates"))
        .withColumn("sales", F.expr("coalesce(daily_sales[business_date], 0)"))
        .selectExpr(
            "origin",
            *STORE_KEYS,
            "business_date",
            "sales",
            f"{_to_fixed_point('zeroifnull(try_divide(sales, line_value))')} AS observed",
            f"{_to_fixed_point('usual_lines')} AS expected",
        )
    )


def _fit_calendar_factors(history_df: DataFrame) -> DataFrame:
    """Fit a factor for every past and future date. Future dates have no sales, so they do not influence the fit."""
    past_df = history_df.select("origin", "business_date", "observed", "expected")
    future_df = history_df.select("origin").distinct()
    future_df = future_df.withColumn(
        "business_date",
        F.expr(f"explode(sequence(origin + 1, origin + {HORIZON_DAYS}))"),
    )
    calendar_df = sum_by(
        past_df.unionByName(future_df, allowMissingColumns=True),
        ["origin", "business_date"],
        ["observed", "expected"],
    )
    calendar_df = (
        calendar_df.fillna(0).withColumn("factor", F.lit(1.0)).repartition("origin")
    )
    for partition_keys, prior_weight in CALENDAR_EFFECTS:
        window = f"OVER (PARTITION BY origin, {partition_keys})"
        effect = _smoothed_ratio(
            f"sum(observed) {window}",
            f"sum({_to_fixed_point('expected * factor')}) {window}",
            prior_weight,
        )
        calendar_df = calendar_df.withColumn("factor", F.col("factor") * effect)
    return calendar_df


def _fit_store_levels(history_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Fit each store's recency-weighted, seasonally adjusted level, multiplied by its own effect for each weekday."""
    recency_weight = (
        f"pow(0.5, datediff(origin, business_date) / {LEVEL_HALF_LIFE_DAYS})"
    )
    daily_df = history_df.join(calendar_df, ["origin", "business_date"]).selectExpr(
        "origin",
        *STORE_KEYS,
        "weekday(business_date) AS own_weekday",
        "observed",
        f"{_to_fixed_point('expected * factor')} AS expected",
        f"{_to_fixed_point(f'sales * {recency_weight}')} AS recent_sales",
        f"{_to_fixed_point(f'factor * {recency_weight}')} AS recent_factor",
    )
    measures = ["observed", "expected", "recent_sales", "recent_factor"]
    store_window = "OVER (PARTITION BY origin, country, store)"
    level = f"""try_divide(double(sum(recent_sales) {store_window}),
        double(sum({_to_fixed_point('recent_factor * effect')}) {store_window}))"""
    # A new store may not have data for every weekday yet, so explode each row across all seven.
    return (
        sum_by(daily_df, ["origin", *STORE_KEYS, "own_weekday"], measures)
        .withColumn("weekday", F.expr("explode(sequence(0, 6))"))
        .repartition("origin", *STORE_KEYS)
        .groupBy("origin", *STORE_KEYS, "weekday")
        .agg(
            *(
                F.expr(f"sum(if(weekday = own_weekday, {name}, 0)) AS {name}")
                for name in measures
            )
        )
        .withColumn("effect", _smoothed_ratio("observed", "expected", SMOOTHING_LINES))
        .withColumn("level", F.expr(f"greatest({level}, 0) * effect"))
    )


def _smoothed_ratio(observed: str, expected: str, prior_weight: int) -> Column:
    return F.expr(
        f"(greatest(double({observed}), 0) + {prior_weight}) / (double({expected}) + {prior_weight})"
    )


def _to_fixed_point(expression: str) -> str:
    """Cast a SQL expression to decimal. Unlike floating-point sums, decimal sums do not depend on row order."""
    return f"CAST({expression} AS DECIMAL(26, 8))"
