"""Exact decimal arithmetic. Rounding is always half away from zero (HALF_UP)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, column


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Divide and round to ``places`` decimal places. A zero or null denominator gives null.

    Decimal division rounds to a scale that depends on the operand types, so rounding its result can
    cause a double-rounding error. Truncating the quotient to one extra digit first avoids this.
    """
    scale = places + 1
    truncated = F.call_function(
        "div", column(numerator) * 10**scale, F.nullifzero(denominator)
    )
    return F.round(truncated * Decimal(1).scaleb(-scale), places)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places, or null if ``total`` is zero."""
    return safe_divide(column(part) * 100, total)


def truncate_to_integer(value: ColumnOrName) -> Column:
    """Truncate toward zero."""
    return column(value).cast("bigint")


def net_of_percent_discount(amount: ColumnOrName, discount_pct: ColumnOrName) -> Column:
    """Apply a percentage discount to ``amount``, rounding to cents. Nulls are treated as zero."""
    amount = F.zeroifnull(amount)
    discount_pct = column(discount_pct)
    net = (amount * (100 - discount_pct) * Decimal("0.01")).cast("decimal(18,2)")
    return F.when(discount_pct != 0, net).otherwise(amount)


def sum_amounts(amounts: ColumnOrName) -> Column:
    """Sum an array of monetary amounts. Null elements are treated as zero."""
    total_type = "decimal(28,2)"
    return F.aggregate(
        amounts,
        F.lit(0).cast(total_type),
        lambda total, amount: (total + F.zeroifnull(amount)).cast(total_type),
    )
