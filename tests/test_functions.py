"""Tests for column expressions, checked against hand-calculated values and exact fractions."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from tillbook.functions.classify import is_non_merchandise
from tillbook.functions.dates import business_date, first_run_after, format_period_title
from tillbook.functions.formats import format_grouped_number, parse_number
from tillbook.functions.json import is_valid_json
from tillbook.functions.measures import (
    average_ticket,
    growth_pct,
    total_growth_from_sums,
)
from tillbook.functions.numbers import safe_divide
from tillbook.functions.text import escape_html, normalize_label, title_case
from tillbook.operators.literals import literal_table
from tillbook.rules import NON_MERCHANDISE


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression on columns ``a`` and ``b`` for each input, preserving order."""

    def evaluate(expression, data_type: str, *inputs):
        pairs = [item if isinstance(item, tuple) else (item, None) for item in inputs]
        string_rows = [
            tuple(None if value is None else str(value) for value in pair)
            for pair in pairs
        ]
        raw_df = literal_table(spark, string_rows, "a string, b string")
        typed_df = raw_df.selectExpr(
            f"CAST(a AS {data_type}) AS a", f"CAST(b AS {data_type}) AS b"
        )
        return [row[0] for row in typed_df.select(expression).collect()]

    return evaluate


@pytest.mark.parametrize("places", [0, 2])
def test_safe_divide_rounds_exactly(apply, places):
    rng = random.Random(1)
    pairs = [
        (
            Decimal(rng.randint(-(10**digits), 10**digits)) / 100,
            Decimal(rng.choice([-8, 3, 40, 200, 10**14 + 1])) / 100,
        )
        for digits in (2, 4, 14)
        for _ in range(300)
    ]
    # This quotient is just below a rounding tie, so double rounding would incorrectly round it up.
    pairs.append((Decimal("5000000000000.00"), Decimal("1000000000000000.01")))

    def divide_half_up(numerator: Decimal, denominator: Decimal) -> Decimal:
        scaled = Fraction(numerator) / Fraction(denominator) * 10**places
        return Decimal(int(scaled + Fraction(1 if scaled > 0 else -1, 2))).scaleb(
            -places
        )

    assert apply(safe_divide("a", "b", places), "decimal(38,2)", *pairs) == [
        divide_half_up(*pair) for pair in pairs
    ]


def test_safe_divide_returns_null_for_zero_divisor_or_null_input(apply):
    assert (
        apply(safe_divide("a", "b"), "decimal(18,2)", (1, 0), (1, None), (None, 1))
        == [None] * 3
    )


@pytest.mark.parametrize(
    ("policy", "closed", "absent"),
    [
        ("standard", -100, -100),
        ("closed_is_zero", 0, 0),
        ("closed_is_hundred", 100, 100),
        ("absent_is_null", -100, None),
    ],
)
def test_growth_policies(apply, policy, closed, absent):
    current_and_prior = [(0, 0), (5, None), (100, 80), (10, -20), (0, 80), (None, 80)]
    growth_rates = apply(
        growth_pct("a", "b", policy), "decimal(18,2)", *current_and_prior
    )
    assert growth_rates == [100, 100, 25, -150, closed, absent]


def test_total_growth_divides_by_one_when_prior_is_zero(apply):
    assert apply(
        total_growth_from_sums("a", "b"), "decimal(18,2)", (50, 0), (1100, 1000)
    ) == [5000, 10]


@pytest.mark.parametrize(
    ("fallback", "without_invoices"), [("null", None), ("zero", 0), ("sales", 7)]
)
def test_average_ticket(apply, fallback, without_invoices):
    tickets = apply(
        average_ticket("a", "b", fallback), "bigint", (5, 2), (-5, 2), (7, 0), (None, 0)
    )
    assert tickets == [3, -3, without_invoices, None]


def test_business_date_starts_at_5am(apply):
    days = apply(
        business_date("a"),
        "timestamp_ntz",
        "2025-03-15 04:59:59.5",
        "2025-03-15 05:00:00",
        None,
    )
    assert days == [date(2025, 3, 14), date(2025, 3, 15), None]


def test_business_date_ignores_daylight_saving(apply):
    days = apply(
        business_date("a"),
        "timestamp_ntz",
        "2024-09-08 05:00:00",
        "2025-04-06 04:59:59",
    )
    assert days == [date(2024, 9, 8), date(2025, 4, 5)]


def test_first_run_after_includes_rows_loaded_exactly_at_run_time(apply):
    run_dates = apply(
        first_run_after("a"),
        "timestamp_ntz",
        "2025-03-16 13:00:00",
        "2025-03-16 13:00:00.000001",
    )
    assert run_dates == [date(2025, 3, 16), date(2025, 3, 17)]


def test_format_period_title(apply):
    assert apply(format_period_title("day", "a"), "date", "2025-09-05") == [
        "INFORME FECHA A FECHA 5 DE SEPTIEMBRE"
    ]
    assert apply(format_period_title("mtd", "a"), "date", "2024-12-31") == [
        "INFORME ACUMULADO DEL 1 AL 31 DE DICIEMBRE"
    ]


def test_label_formatting(apply):
    assert apply(
        title_case("a"), "string", "SAN-PEDRO sula", "2DO", " ÑANDÚ ", "", None
    ) == [
        "San-Pedro Sula",
        "2do",
        " Ñandú ",
        "",
        None,
    ]
    assert apply(normalize_label("a"), "string", " Plaza  Sól ñu ") == ["PLAZA SOL ÑU"]
    assert apply(escape_html("a"), "string", '<b> &lt; "') == [
        "&lt;b&gt; &amp;lt; &quot;"
    ]


def test_format_grouped_number(apply):
    numbers = ("1234567.125", "-0.004", "-0.5", "1000", None)
    assert apply(format_grouped_number("a", 2), "decimal(18,4)", *numbers) == [
        "1,234,567.13",
        "0.00",
        "-0.50",
        "1,000.00",
        None,
    ]
    assert apply(format_grouped_number("a", 0, "dot"), "decimal(18,4)", *numbers) == [
        "1.234.567",
        "0",
        "-1",
        "1.000",
        None,
    ]
    trimmed = format_grouped_number("a", 2, "dot", trim_zeros=True)
    assert apply(trimmed, "decimal(18,4)", *numbers) == [
        "1.234.567,13",
        "0",
        "-0,5",
        "1.000",
        None,
    ]


def test_parse_number(apply):
    expected = [Decimal("1234567.89"), Decimal("12.5"), None, None]
    assert (
        apply(
            parse_number("a", "comma"), "string", "1,234,567.89", " 12.5% ", "", "1e3"
        )
        == expected
    )
    assert (
        apply(
            parse_number("a", "dot"), "string", "1.234.567,89", "12,5%", None, "1,2,3"
        )
        == expected
    )


def test_is_non_merchandise_matches_exact_names_or_substrings(apply):
    categories = ("BOLSA", "BOLSAS DE PLAYA", "CUPON WEB", "cupon", None)
    assert apply(
        is_non_merchandise("a", NON_MERCHANDISE["hn"]), "string", *categories
    ) == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_is_valid_json_requires_a_single_complete_value(apply):
    assert apply(is_valid_json("a"), "string", '{"a": 1}', " [1]\n") == [True, True]
    # Synthetic inputs, intentionally malformed.
    assert not any(
        apply(
            is_valid_json("a"),
            "string",
            '{"a": 1',
            '{"a": 1} x',
            "{}, {}",
            "{}]",
            "",
            None,
        )
    )
