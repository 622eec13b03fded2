"""Sales forecasts from the seasonal model, reported alongside actuals and a naive baseline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.pos import STORE_KEYS, STORE_DAY_KEYS, store_days
from tillbook.functions.dates import month_of
from tillbook.models.seasonal import SeasonalModel
from tillbook.operators.frames import sum_by, cast_to_schema
from tillbook.plans.calendar import ONE_DAY, as_date, month_end
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint, resolve_output_folder

DEFAULT_FORECAST_MONTH = date(2025, 6, 1)


def store_sales_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    month: date = DEFAULT_FORECAST_MONTH,
) -> DataFrame:
    """Forecast daily sales in ``month`` for stores with sales in the previous month.

    The model is trained only on earlier dates, and predictions use the saved model. ``baseline`` is
    the store's mean daily sales in the previous month.
    """
    month_start = as_date(month).replace(day=1)
    origin = month_start - ONE_DAY
    store_days_df = checkpoint(store_days(Sources(spark, source_dir)))
    model = SeasonalModel(
        spark, f"{resolve_output_folder(spark, output_dir)}/store_sales_model"
    )
    model.fit(store_days_df, [origin])

    previous_month_df = store_days_df.where(
        F.col("business_date").between(origin.replace(day=1), origin)
    )
    future_df = sum_by(previous_month_df, STORE_KEYS, ["sales"]).selectExpr(
        *STORE_KEYS,
        f"DATE '{origin}' AS origin",
        f"double(sales) / {origin.day} AS baseline",
        f"explode(sequence(DATE '{month_start}', DATE '{month_end(month_start)}')) AS business_date",
    )
    return cast_to_schema(
        model.predict(future_df)
        .join(store_days_df, list(STORE_DAY_KEYS), "left")
        .withColumn("actual", F.zeroifnull("sales")),
        "country string, store string, business_date date, actual decimal(18,2), baseline double, forecast double",
    )


def month_end_projection(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_FORECAST_MONTH.year,
    through_day: int = 15,
) -> DataFrame:
    """Project each store's full-month sales from its sales through ``through_day``, for every month of ``year``.

    The projection is month-to-date sales plus a forecast of the remaining days, from a model trained only on data
    through that cutoff. Unlike ``pro_rata``, it accounts for whether paydays and campaigns fall before or after it.
    """
    if not 1 <= through_day <= 27:
        raise ValueError(
            "through_day must be between 1 and 27, so that every month has days left"
        )
    store_days_df = checkpoint(store_days(Sources(spark, source_dir)))
    monthly_df = (
        store_days_df.where(F.year("business_date") == year)
        .groupBy(*STORE_KEYS, month_of("business_date").alias("month"))
        .agg(
            F.expr(
                f"sum(sales) FILTER (WHERE day(business_date) <= {through_day}) AS mtd_sales"
            ),
            F.expr("sum(sales) AS actual"),
        )
        .where("mtd_sales IS NOT NULL")
        .withColumn("origin", F.date_add("month", through_day - 1))
    )
    model = SeasonalModel(
        spark, f"{resolve_output_folder(spark, output_dir)}/month_end_model"
    )
    model.fit(store_days_df, sorted(monthly_df.agg(F.collect_set("origin")).first()[0]))

    remaining_days_df = monthly_df.selectExpr(
        "*", "explode(sequence(origin + 1, last_day(month))) AS business_date"
    )
    projection_df = (
        model.predict(remaining_days_df)
        .groupBy(*STORE_KEYS, "month", "mtd_sales", "actual")
        .agg(F.expr("sum(CAST(forecast AS DECIMAL(24, 6))) AS rest"))
        .selectExpr(
            "*",
            f"double(mtd_sales) * day(last_day(month)) / {through_day} AS pro_rata",
            "mtd_sales + rest AS projection",
        )
    )
    return cast_to_schema(
        projection_df,
        """country string, store string, month date, mtd_sales decimal(18,2), actual decimal(18,2),
        pro_rata double, projection double""",
    )
