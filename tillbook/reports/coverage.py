"""Jobs that describe report runs: their schedule, date ranges and source data completeness."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.flat import get_flat_sales
from tillbook.facts.pos import get_dated_lines
from tillbook.functions.columns import first_match, map_lookup
from tillbook.functions.dates import format_period_title
from tillbook.operators.currency import join_rate_as_of
from tillbook.operators.frames import union_by_name, sum_by, cast_to_schema
from tillbook.operators.literals import literal_table
from tillbook.operators.periods import (
    RUN_PERIOD_KEYS,
    with_business_date,
    period_totals,
    side_by_side,
)
from tillbook.plans.calendar import (
    CADENCES,
    FIRST_RUN_DATE,
    LAST_RUN_DATE,
    PERIODS,
    Calendar,
    report_periods,
    run_dates,
)
from tillbook.plans.catalog import SCHEDULE
from tillbook.rules import CUTOFF_HOUR, USD_CURRENCY_ID, LEDGERS
from tillbook.sources.rates import get_feed_rates, get_table_rates
from tillbook.sources.sinks import write_table
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint, resolve_output_folder

FLAT_COUNTRIES = ("PE", "VE")


def run_calendar(
    spark: SparkSession,
    source_dir: str,
    first: date = FIRST_RUN_DATE,
    last: date = LAST_RUN_DATE,
) -> DataFrame:
    """Return every run of the four cadences with its period bounds, titles and current and prior-year order counts."""
    runs = literal_table(
        spark,
        [
            (day, cadence, period, current.start, current.end, prior.start, prior.end)
            for cadence in CADENCES
            for day in run_dates(first, last, cadence)
            for period in PERIODS
            for current, prior in [report_periods(day, period)]
        ],
        """run_date date, cadence string, period string, start_date date, end_date date, prior_start date,
        prior_end date""",
    )
    calendar = Calendar(run_dates(first, last), with_prior=True)
    orders = Sources(spark, source_dir)["pos_order"].withColumn("orders", F.lit(1))
    orders = with_business_date(orders, "create_date", calendar, CUTOFF_HOUR)
    order_counts = side_by_side(
        period_totals(orders, calendar, [], ["orders"]), RUN_PERIOD_KEYS, ["orders"]
    )
    titles = {period: format_period_title(period, "end_date") for period in PERIODS}
    return (
        runs.join(order_counts, list(RUN_PERIOD_KEYS), "left")
        .select(
            *runs.columns,
            map_lookup("period", titles).alias("title"),
            "orders",
            "orders_ly",
        )
        .fillna(0)
    )


def report_completeness(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first: date = FIRST_RUN_DATE,
    last: date = LAST_RUN_DATE,
) -> DataFrame:
    """Check that each country's daily run has an exchange rate and source rows for both periods.

    Runs whose ``status`` is not ``ok`` are also written as alerts. ``blocks`` is true if the missing data
    would prevent the report from being emailed.
    """
    sources = Sources(spark, source_dir)
    dates = run_dates(first, last)
    expected_runs = literal_table(
        spark,
        [
            (
                spec.country,
                day,
                spec.currency,
                spec.rate.source,
                bool(spec.required_periods),
                USD_CURRENCY_ID,
            )
            for spec in SCHEDULE["daily"]
            for day in dates
        ],
        """country string, run_date date, currency string, rate_source string, checked boolean,
        currency_id bigint""",
    )
    row_counts = (
        period_totals(
            _source_rows(sources), Calendar(dates), ["country"], ["line_count"]
        )
        .groupBy("country", "run_date")
        .agg(
            *(
                F.expr(f"sum(line_count) FILTER (WHERE period = '{p}') AS {p}_rows")
                for p in PERIODS
            )
        )
    )
    feed_rates = get_feed_rates(
        sources,
        [spec.currency for spec in SCHEDULE["daily"] if spec.rate.source == "feed"],
    )
    rate_ok_by_source = {
        "fixed": True,
        "feed": F.isnotnull("feed_rate"),
        "table": F.isnotnull("rate"),
    }
    failure_conditions = {
        "empty_mtd": F.expr("mtd_rows = 0"),
        "empty_day": F.expr("day_rows = 0"),
        "no_rate": F.expr("NOT rate_ok"),
    }
    checks = (
        join_rate_as_of(
            expected_runs, get_table_rates(sources), "currency_id", "run_date"
        )
        .join(
            feed_rates.selectExpr(
                "currency", "rate_date AS run_date", "rate AS feed_rate"
            ),
            ["currency", "run_date"],
            "left",
        )
        .join(row_counts, ["country", "run_date"], "left")
        .fillna(0, ["day_rows", "mtd_rows"])
        .withColumn("rate_ok", map_lookup("rate_source", rate_ok_by_source))
        .withColumns(
            {
                "status": first_match(failure_conditions, "ok"),
                "blocks": F.expr("checked AND day_rows = 0"),
            }
        )
    )
    schema = """country string, run_date date, day_rows bigint, mtd_rows bigint, rate_ok boolean,
        status string, blocks boolean"""
    checks = checkpoint(cast_to_schema(checks, schema))
    write_table(
        checks.where("status <> 'ok'"),
        f"{resolve_output_folder(spark, output_dir)}/report_alerts",
    )
    return checks


def _source_rows(sources: Sources) -> DataFrame:
    """Union the dated rows from each country's source table."""
    country = F.col("country")
    documents = sources["ledger_document"].selectExpr(
        "*", "date(doc_date) AS business_date", "1 AS line_count"
    )
    tables = (
        get_dated_lines(sources).where(~country.isin(*LEDGERS, *FLAT_COUNTRIES)),
        documents.where(country.isin(*LEDGERS) & F.isnotnull("doc_date")),
        get_flat_sales(sources),
    )
    return union_by_name(
        table.selectExpr("country", "business_date", "line_count") for table in tables
    )


def literal_window_gap(
    spark: SparkSession,
    source_dir: str,
    first: date = FIRST_RUN_DATE,
    last: date = LAST_RUN_DATE,
) -> DataFrame:
    """Measure how much the legacy date bounds overstate Peru's and Venezuela's sales in historical reruns.

    The legacy daily window includes the run date, and the month-to-date window extends to the 1st of the next
    month. This was harmless in live runs, when later rows did not exist yet, but overcounts in a backfill.
    """
    dates = run_dates(first, last)
    measures = ["sales", "line_count"]
    daily_totals = sum_by(
        get_flat_sales(Sources(spark, source_dir)),
        ["country", "business_date"],
        measures,
    )
    join_keys = ["country", *RUN_PERIOD_KEYS]
    standard_totals = period_totals(
        daily_totals, Calendar(dates), ["country"], measures
    ).drop("side")
    legacy_totals = period_totals(
        daily_totals, Calendar(dates, rule="through_next_month"), ["country"], measures
    )
    runs = literal_table(
        spark,
        [
            (country, day, period)
            for country in FLAT_COUNTRIES
            for day in dates
            for period in PERIODS
        ],
        "country string, run_date date, period string",
    )
    differences = (
        runs.join(standard_totals, join_keys, "left")
        .join(
            legacy_totals.selectExpr(
                *join_keys, "sales AS literal_sales", "line_count AS literal_rows"
            ),
            join_keys,
            "left",
        )
        .fillna(0)
        .selectExpr(
            "*",
            "literal_sales - sales AS excess",
            "literal_rows - line_count AS extra_rows",
        )
    )
    return cast_to_schema(
        differences,
        """country string, run_date date, period string, sales decimal(18,2), literal_sales decimal(18,2),
        excess decimal(18,2), extra_rows bigint""",
    )
