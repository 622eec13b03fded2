"""Tests for audits and store analyses, using small inputs and hand-calculated expected values."""

from datetime import date

import pytest

from tests.support import (
    Tills,
    make_ledger_document,
    make_journal_entry,
    values,
    write_sources,
)
from tillbook.cli import JOBS

CR_SALES_ACCOUNT = "41209501"
FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)
DAY = date(2025, 3, 15)
LAST_YEAR = "2024-03-15 12:00"


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: values(
        JOBS[job](spark, write_sources(tmp_path, **tables)).drop("country")
    )


def test_absolute_subtotals_count_net_refund_as_sale(run):
    builder = (
        Tills("BO")
        .sell(100, store="a")
        .sell(10, user=2)
        .sell(-40, user=2)
        .sell(5, store="B")
    )
    rows = run(
        "absolute_subtotal_inflation",
        res_users=[{"id": 1}, {"id": 2}],
        **builder.tables(),
    )
    assert rows == [("A", DAY, 2, 1, 70, 130, 60)]


def test_shared_user_sales_are_double_counted_across_branches(run):
    users = [{"id": 1, "branches": ["N"]}, {"id": 2, "branches": ["N", "S", "S"]}]
    rows = run(
        "branch_double_count",
        res_users=users,
        **Tills("HN").sell(7).sell(100, user=2).tables(),
    )
    assert rows == [
        (MARCH, "N", 2, 1, 107, 40.33, 66.67),
        (MARCH, "S", 1, 1, 200, 66.66, 133.34),
    ]


def test_branches_are_grouped_transitively_by_shared_users(run):
    user_branches = [
        ["A", "B"],
        ["B", "C", "CANAL MODERNO"],
        ["D", "CANAL MODERNO", None],
    ]
    users = [
        {"id": user_id, "country": "HN", "branches": branches}
        for user_id, branches in enumerate(user_branches, 1)
    ]
    builder = Tills("HN").sell(10).sell(5, user=2).sell(99, user=3, state="draft")
    assert run("branch_user_groups", res_users=users, **builder.tables()) == [
        *((branch, "A", 3, 2, 15) for branch in "ABC"),
        ("D", "D", 1, 1, 0),
    ]


def test_business_date_definitions_differ_around_5am_cutoff(run):
    builder = Tills("SV").sell(
        10, at="2025-03-16 05:00", create_date="2025-03-16 04:59:59"
    )
    builder.sell(1, at="2025-03-16 04:59:59.5")
    assert run("business_day_clock_comparison", **builder.tables()) == [
        (DAY, 1, 11, 0, 1, 1),
        (date(2025, 3, 16), 10, 0, 11, 0, 0),
    ]


def test_invoice_number_gaps_are_detected_per_series(run):
    numbers = [
        ("F1-001", 1),
        ("F1-1", 2),
        ("F1-5", 4),
        ("F1-5", 3),
        ("F1-6", 5),
        ("f1-3", 6),
        ("F1-3-x", 7),
    ]
    invoices = [
        {"number": number, "document_date": f"2025-03-0{day}"}
        for number, day in numbers
    ]
    assert run("invoice_number_gaps", flat_invoice=invoices) == [
        ("F1", 2, 4, 3, date(2025, 3, 2), date(2025, 3, 3))
    ]


def test_growth_is_split_into_comparable_new_and_closed_stores(run):
    builder = (
        Tills("SV")
        .sell(100, at=LAST_YEAR)
        .sell(120)
        .sell(50, store="B")
        .sell(300, store="C", at=LAST_YEAR)
    )
    assert run("like_for_like_growth", **builder.tables()) == [
        (MARCH, "closed", 1, 0, 300, -100, -75),
        (MARCH, "comparable", 1, 120, 100, 20, 5),
        (MARCH, "new", 1, 50, 0, 100, 12.5),
    ]


def test_growth_policies_differ_only_for_store_without_sales(run):
    builder = (
        Tills("SV")
        .sell(-50, at=LAST_YEAR)
        .sell(25)
        .sell(5, store="B")
        .sell(9, store="C", at=LAST_YEAR)
    )
    assert run("growth_policy_comparison", **builder.tables()) == [
        ("A", MARCH, 25, -50, -150, -150, -150, True),
        ("B", MARCH, 5, 0, 100, 100, 100, True),
        ("C", MARCH, 0, 9, -100, 0, 100, False),
    ]


def test_aligned_growth_compares_same_weekday_of_prior_year(run):
    builder = (
        Tills("SV").sell(40, at=LAST_YEAR).sell(100, at="2024-03-16 12:00").sell(90)
    )
    assert run("weekday_aligned_growth", **builder.tables())[-1] == (
        "A",
        DAY,
        90,
        40,
        100,
        125,
        -10,
    )


def test_abc_class_uses_cumulative_sales_of_higher_ranked_products(run):
    builder = Tills("SV")
    for product, amount in enumerate([70, 10, 10, 5, 5, -3]):
        builder.sell(amount, category=str(product))
    assert run("product_abc_classes", **builder.tables()) == [
        (1, 70, 1, 70, "A"),
        (2, 10, 2, 80, "A"),
        (3, 10, 3, 90, "B"),
        (4, 5, 4, 95, "B"),
        (5, 5, 5, 100, "C"),
    ]


def test_running_sales_fill_date_gaps_and_reset_monthly(run):
    builder = (
        Tills("SV")
        .sell(1, at="2025-02-22 12:00")
        .sell(10, at="2025-02-23 12:00")
        .sell(100, at="2025-03-01 12:00")
    )
    rows = run("running_store_sales", **builder.tables())
    assert len(rows) == 8
    assert rows[-2:] == [
        ("A", date(2025, 2, 28), 0, 0, 11, 11, 11),
        ("A", MARCH, 1, 100, 100, 111, 110),
    ]


def test_store_ranking_breaks_ties_by_name(run):
    builder = (
        Tills("SV")
        .sell(5, store="B", at="2025-02-10 12:00")
        .sell(10)
        .sell(10, store="B")
        .sell(40, store="C")
    )
    assert run("store_ranking", **builder.tables()) == [
        (FEBRUARY, "B", 5, 1, None, None, 100),
        (MARCH, "A", 10, 2, None, None, 16.67),
        (MARCH, "B", 10, 3, 1, -2, 16.67),
        (MARCH, "C", 40, 1, None, None, 66.67),
    ]


def test_elasticity_is_minus_two_when_units_quadruple_at_half_price(run):
    builder = (
        Tills("SV").sell(10, 1).sell(20, 4).sell(-10, -1).sell(3, 1, category="Bolsas")
    )
    assert run("price_elasticity", **builder.tables()) == [
        ("Blusas", 2, 1, -2),
        ("Bolsas", 1, 1, None),
    ]


def test_ledger_fact_applies_signs_and_discounts(run):
    invoice = make_ledger_document(
        "CR",
        1,
        [("other", "C", 1, 9), (CR_SALES_ACCOUNT, "C", 2, "0.25")],
        disc_prcnt=10,
    )
    credit_note = make_ledger_document(
        "CR", 2, [(CR_SALES_ACCOUNT, "BOD001", 1, 30)], kind="14"
    )
    business_units = [
        {"country": "CR", "col0": "C", "col1": name} for name in ("Norte", "Centro")
    ]
    manual_entries = [
        make_journal_entry("CR", 3, "30", [(CR_SALES_ACCOUNT, "unlisted", 2, 7)])
    ]
    rows = run(
        "ledger_sales_fact",
        ledger_document=[invoice, credit_note],
        journal_entry=manual_entries,
        business_units=business_units,
    )
    assert rows == [
        ("credit_note", 2, 0, DAY, "BOD001", "CANAL MODERNO", -30, -1),
        ("invoice", 1, 1, DAY, "C", "Centro", 0.23, 2),
        ("manual", 3, 0, DAY, "unlisted", "CANAL MODERNO", 5, 0),
    ]


def test_journal_reconciliation_classifies_each_mismatch(run):
    def make_posting(entry_id, doc_number, amount=10, **kwargs):
        return make_journal_entry(
            "CR",
            entry_id,
            "13",
            [(CR_SALES_ACCOUNT, "C", 0, amount)],
            source=doc_number,
            **kwargs,
        )

    documents = [
        make_ledger_document("CR", doc_number, [(CR_SALES_ACCOUNT, "C", 1, 10)])
        for doc_number in range(1, 6)
    ]
    entries = [
        make_posting(1, 1),
        make_posting(2, 3),
        make_posting(3, 3),
        make_posting(4, 4, 9),
        make_posting(5, 5, day="2025-03-16"),
    ]
    entries.append(make_posting(6, 6))
    assert run(
        "journal_document_reconciliation",
        ledger_document=documents,
        journal_entry=entries,
    ) == [
        ("13", 2, "unposted", 0, 10, None),
        ("13", 3, "posted_twice", 2, 10, 20),
        ("13", 4, "amount", 1, 10, 9),
        ("13", 5, "date", 1, 10, 10),
        ("13", 6, "no_document", 1, None, 10),
    ]


def test_price_volume_mix_decomposes_sales_change_into_six_effects(spark, tmp_path):
    builder = Tills("MX")
    prior_year = {"at": "2024-03-15 12:00"}
    builder.sell(100, 10, **prior_year).sell(66, 6).sell(
        100, 3, category="Faldas", **prior_year
    ).sell(300, 10, category="Faldas")
    builder.sell(40, 1, category="Capas").sell(25, 1, category="Velos", **prior_year)
    builder.sell(-5, 1, category="Cupones").sell(
        -8, 1, category="Cupones", **prior_year
    )
    builder.sell(9, store="Closed", **prior_year).sell(1_000, at="2025-04-15 12:00")
    bridge_df = JOBS["price_volume_mix"](
        spark, write_sources(tmp_path, **builder.tables())
    ).drop("country", "month")
    # Price effect: 66 - 6 * 10 plus 300 - 10 * 33.33...; volume effect: 200 * (16 / 13 - 1).
    assert values(bridge_df) == [
        ("A", 401, 217, -27.33, 46.15, 147.18, 40, -25, 3),
        ("Closed", 0, 9, 0, 0, 0, 0, -9, 0),
    ]
