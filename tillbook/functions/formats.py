"""Number formatting and parsing: ``1,234.50`` (comma style) or ``1.234,50`` (dot style)."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, column

NumberStyle = Literal["comma", "dot"]

_MAX_WHOLE_DIGITS = 15


def format_grouped_number(
    value: ColumnOrName,
    places: int,
    style: NumberStyle = "comma",
    *,
    trim_zeros: bool = False,
) -> Column:
    """Format a number with thousands separators. Nulls are preserved."""
    fraction = ("#" if trim_zeros else "0") * places
    pattern = f"#,##0.{fraction}" if places else "#,##0"
    # format_number rounds half to even, so round half up first.
    text = F.call_function("format_number", F.round(value, places), F.lit(pattern))
    return F.translate(text, ",.", ".,") if style == "dot" else text


def format_percent(value: ColumnOrName, style: NumberStyle = "comma") -> Column:
    """Format a percentage with two decimal places and a ``%`` suffix. Nulls are preserved."""
    return F.concat(format_grouped_number(value, 2, style), F.lit("%"))


def parse_number(text: ColumnOrName, style: NumberStyle = "comma") -> Column:
    """Parse a formatted number to two decimal places, or null if invalid. A trailing ``%`` is ignored."""
    group_sep, decimal_sep = (".", ",") if style == "dot" else (",", ".")
    # Grouping separators do not affect the value, so they are accepted in any position.
    seps = f"[{group_sep}]*+"
    pattern = f"{seps}-?{seps}(?:[0-9]{seps}){{1,{_MAX_WHOLE_DIGITS}}}(?:[{decimal_sep}]{seps}[0-9][0-9{group_sep}]*+)?"
    digits = F.replace(F.btrim(text, F.lit(" %")), F.lit(group_sep))
    normalized = (
        F.replace(digits, F.lit(decimal_sep), F.lit(".")) if style == "dot" else digits
    )
    return F.when(
        column(text).rlike(rf"\A *{pattern}%? *\z"), normalized.cast("decimal(18,2)")
    )
