"""Exchange rates from stored daily feed responses and from the accounting system's rate table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import first_match
from tillbook.functions.json import is_valid_json, cast_json_number
from tillbook.rules import USD_CURRENCY_ID
from tillbook.sources.tables import Sources


def parse_feed_payloads(sources: Sources) -> DataFrame:
    """Return each feed date's ``payload`` and parsed ``rates`` map, which is null if the payload is malformed."""
    rates = F.try_variant_get(
        F.try_parse_json("payload"), "$.rates", "map<string,variant>"
    )
    return _get_usd_rate_rows(sources, "feed").select(
        "rate_date", "payload", F.when(is_valid_json("payload"), rates).alias("rates")
    )


def get_feed_quotes(
    sources: Sources, currencies: Sequence[str], *, as_quoted: bool = False
) -> DataFrame:
    """Return a ``status`` for each feed date and currency, with ``rate`` in units per USD if the status is ``ok``.

    The rate has eight decimal places, like a stored rate, or the feed's full precision if ``as_quoted`` is set.
    """
    quote = F.col("quote")
    status = first_match(
        {
            "bad_payload": F.col("rates").isNull(),
            "missing": quote.isNull() | F.is_variant_null(quote),
            "ok": (cast_json_number(quote, "double") > 0) & F.col("rate").isNotNull(),
        },
        otherwise="invalid",
    )
    rate = (
        F.when(F.col("rate") > 0, cast_json_number(quote, "decimal(27,17)")).otherwise(
            0
        )
        if as_quoted
        else F.col("rate")
    )
    return (
        parse_feed_payloads(sources)
        .withColumn("currency", F.explode(F.lit(list(currencies))))
        .withColumn("quote", F.try_element_at("rates", "currency"))
        .withColumn("rate", cast_json_number(quote, "decimal(18,8)"))
        .withColumn("status", status)
        .select(
            "rate_date",
            "currency",
            "status",
            F.when(F.col("status") == "ok", rate).alias("rate"),
        )
    )


def get_feed_rates(
    sources: Sources, currencies: Sequence[str], *, as_quoted: bool = False
) -> DataFrame:
    """Return the valid feed rates as ``currency``, ``rate_date`` and ``rate`` in units per USD."""
    return (
        get_feed_quotes(sources, currencies, as_quoted=as_quoted)
        .where("status = 'ok'")
        .drop("status")
    )


def get_table_rates(sources: Sources) -> DataFrame:
    """Return the rate table's ``rate_date`` and ``rate`` in USD per unit, rounded to the four decimals reports use.

    Null rates are kept because they mask older rates in an as-of lookup.
    """
    return _get_usd_rate_rows(sources, "table").selectExpr(
        "currency_id", "rate_date", "round(rate, 4) AS rate"
    )


def _get_usd_rate_rows(sources: Sources, origin: str) -> DataFrame:
    return sources["fx_rate"].where(
        (F.col("origin") == origin) & (F.col("currency_id") == USD_CURRENCY_ID)
    )
