"""Strict JSON validation and parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName

_END_SENTINEL = "end of text"


def is_valid_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON value. Never null.

    Spark's parsers ignore anything after the first value. The text is therefore wrapped in an array with a
    sentinel as the next element, so trailing content either fails to parse or displaces the sentinel.
    """
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f', "{_END_SENTINEL}"]'))
    )
    return F.try_variant_get(parsed_array, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def cast_json_number(value: ColumnOrName, data_type: str) -> Column:
    """Cast a variant to ``data_type`` if it is a JSON number. Anything else, including numeric strings, gives null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.try_variant_get(value, "$", data_type))
