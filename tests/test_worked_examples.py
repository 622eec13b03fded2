"""End-to-end job tests, using small inputs and hand-calculated expected values."""

from datetime import date

import pytest

from tests.support import (
    Tills,
    make_ledger_document,
    make_journal_entry,
    make_rate_table_row,
    values,
    write_sources,
)
from tillbook.cli import JOBS

CR_SALES_ACCOUNT = "41209501"
MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
INVOICED_LINE = {
    "invoice_status": "invoiced",
    "create_date": "2025-03-15 12:00",
    "create_uid": 1,
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_sources(tmp_path, **tables))


def test_missing_rate_defaults_to_zero_for_user_with_postings(run):
    lines = [
        INVOICED_LINE | {"price_subtotal": 100, "create_uid": user_id}
        for user_id in (1, 2)
    ]
    lines.append(
        INVOICED_LINE | {"price_subtotal": 1_000, "create_date": "2025-03-15 04:00"}
    )
    posting = make_journal_entry(
        "GT", 1, "move", [("23", None, 5, 0)] * 2, day="2025-03-16"
    ) | {"create_uid": 1}
    rates = [
        make_rate_table_row("2025-03-01", "0.12987"),
        make_rate_table_row("2025-03-16", None),
    ]
    assert values(
        run(
            "user_rate_fallback",
            sale_order_line=lines,
            journal_entry=[posting],
            fx_rate=rates,
        )
    ) == [
        (date(2025, 3, 15), 1, 1_000, "global", 0.1299, 129.9),
        (date(2025, 3, 16), 1, 100, "user", 0, 0),
        (date(2025, 3, 16), 2, 100, "global", None, None),
    ]


def test_pos_sales_convert_at_next_day_table_rate(run):
    builder = (
        Tills("GT").sell(1_000).sell(7, at="2025-03-14 12:00").sell(50, state="draft")
    )
    rates = [
        make_rate_table_row("2025-03-16", "0.12987"),
        make_rate_table_row("2025-03-17", "0.5"),
    ]
    assert values(run("sales_at_table_rate", fx_rate=rates, **builder.tables())) == [
        (date(2025, 3, 14), 1, 7, None, None, None),
        (date(2025, 3, 15), 1, 1_000, date(2025, 3, 16), 0.1299, 129.9),
    ]


def test_header_discount_is_allocated_equally_and_pro_rata(run):
    lines = [
        (CR_SALES_ACCOUNT, "C", 1, 10),
        (CR_SALES_ACCOUNT, "C", 1, 30),
        ("other", "C", 1, 30),
    ]
    allocation_df = run(
        "header_discount_allocation",
        ledger_document=[make_ledger_document("CR", 1, lines, disc_sum=10)],
    )
    assert values(
        allocation_df, "line_pos", "equal_share", "value_share", "deducted"
    ) == [
        (0, 3.333333, 1.43, True),
        (1, 3.333333, 4.28, True),
        (2, 3.333333, 4.29, False),
    ]


def test_net_revenue_is_gross_less_discounts_and_returns_plus_journals(run):
    invoice = make_ledger_document(
        "CR",
        1,
        [(CR_SALES_ACCOUNT, "C", 1, 200), ("other", "C", 1, 999)],
        disc_prcnt=10,
    )
    credit_note = make_ledger_document(
        "CR", 1, [(CR_SALES_ACCOUNT, "C", 1, 30)], kind="14"
    )
    manual_entry = make_journal_entry("CR", 1, "30", [(CR_SALES_ACCOUNT, "C", 2, 7)])
    bridge_df = run(
        "net_revenue_bridge",
        ledger_document=[invoice, credit_note],
        journal_entry=[manual_entry],
    )
    assert values(bridge_df) == [("CR", "C", MARCH, 200, 20, 30, 5, 155, 16.67)]


def test_empty_and_unbalanced_journal_entries_are_reported(run):
    entries = [
        make_journal_entry(
            "CR", 1, "13", [(CR_SALES_ACCOUNT, "C", 0, 10), ("bank", None, 10, None)]
        ),
        make_journal_entry(
            "CR", 2, "13", [(CR_SALES_ACCOUNT, "C", 0, 10), ("bank", None, "9.99", 0)]
        ),
        make_journal_entry("CR", 3, "30", []),
    ]
    unbalanced_df = run("unbalanced_journal_entries", journal_entry=entries)
    assert values(unbalanced_df, "trans_id", "line_count", "difference", "revenue") == [
        (2, 2, -0.01, 10),
        (3, 0, 0, 0),
    ]


def test_channel_mix_separates_channel_store_and_unnamed_cost_centres(run):
    lines = [
        (CR_SALES_ACCOUNT, "BOD001", 1, 10),
        (CR_SALES_ACCOUNT, "blank", 1, 20),
        (CR_SALES_ACCOUNT, "C", 1, 30),
    ]
    business_units = [
        {"country": "CR", "col0": "blank", "col1": ""},
        {"country": "CR", "col0": "C", "col1": "Centro"},
    ]
    mix_df = run(
        "channel_mix",
        ledger_document=[make_ledger_document("CR", 1, lines)],
        business_units=business_units,
    )
    assert values(mix_df, "route", "sales", "share") == [
        ("channel", 10, 16.67),
        ("store", 30, 50),
        ("unnamed", 20, 33.33),
    ]


def test_total_growth_differs_from_mean_cost_centre_growth(run):
    documents = [
        make_ledger_document(
            "CR",
            1,
            [(CR_SALES_ACCOUNT, "A", "2.9", 100), (CR_SALES_ACCOUNT, "B", 2, 300)],
            day="2024-03-10",
        ),
        make_ledger_document(
            "CR",
            2,
            [(CR_SALES_ACCOUNT, "A", "5.9", 150), (CR_SALES_ACCOUNT, "BOD001", 1, 8)],
        ),
    ]
    totals_df = (
        run("report_totals", ledger_document=documents)
        .where("month = '2025-03-01'")
        .drop("country", "month")
    )
    assert values(totals_df) == [
        ("all", 3, 158, 400, 6, 4, -60.5, 50, 16.67),
        ("channel", 1, 8, 0, 1, 0, 800, 100, 100),
        ("stores", 2, 150, 400, 5, 4, -62.5, 25, -25),
    ]


def test_invoiced_order_lines_are_attributed_by_line_date_and_user(run):
    builder = (
        Tills("GT")
        .sell(100, 2)
        .sell(10, 5, category="Cupones")
        .sell(80, 4, at="2024-03-15 12:00")
    )
    header = {
        "date_order": "2025-01-01",
        "order_uid": 1,
        "state": "draft",
        "x_studio_moneda": "USD",
    }
    lines = [
        INVOICED_LINE
        | header
        | {"create_uid": 2, "price_subtotal": 40, "qty_invoiced": 3}
    ]
    lines.append(lines[0] | {"invoice_status": "to invoice"})
    users = [
        {"id": 1, "name_large": "Centro"},
        {"id": 2, "name_large": "x Canal Moderno"},
    ]
    tables = builder.tables() | {"sale_order_line": lines, "res_users": users}
    report_df = run(
        "report_gt_invoiced_lines",
        fx_rate=[make_rate_table_row("2025-03-16", "0.125")],
        **tables,
    )
    assert values(report_df.where("period = 'day'").drop("period")) == [
        ("CANAL MODERNO", "channel", 1, 40, 0, 3, 0, 5, 0, 100, 100),
        ("CENTRO", "stores", 1, 110, 80, 2, 4, 13.75, 10, 37.5, -50),
    ]


def test_order_revenue_reconciliation_isolates_effect_of_each_rule(run):
    header = {
        "date_order": "2025-03-15 12:00",
        "order_uid": 1,
        "state": "sale",
        "currency_rate": "0.125",
    }
    usd_fields = {
        "x_studio_moneda": "USD",
        "untaxed_amount_invoiced": 10,
        "price_subtotal": 12,
        "product_id": 1,
    }
    lines = [INVOICED_LINE | header | usd_fields | {"create_date": "2025-04-01 05:00"}]
    lines.append(header | {"untaxed_amount_invoiced": 7})
    bridge_df = run(
        "order_revenue_reconciliation",
        sale_order_line=lines,
        product_product=[{"id": 1, "categ_name": "Blusas"}],
        res_users=[{"id": 1, "bussiness_units": "a", "name_large": "b"}],
    )
    assert values(bridge_df) == [
        (MARCH, "A", 80, 7, -7, 16, -84, -12, 0, 0),
        (APRIL, "A", 0, 0, 0, 0, 0, 12, -12, 0),
        (APRIL, "B", 0, 0, 0, 0, 0, 0, 12, 12),
    ]


def test_order_counts_are_non_additive_across_categories(run):
    builder = Tills("SV").sell(10).sell(5, category=None).sell(6, store="B")
    builder.lines[1]["order_id"] = builder.lines[0]["order_id"]
    assert values(
        run("sales_rollup", **builder.tables()),
        "grain",
        "store",
        "category",
        "sales",
        "orders",
        "ticket",
    ) == [
        ("category", "A", "Blusas", 10, 1, 10),
        ("category", "A", None, 5, 1, 5),
        ("category", "B", "Blusas", 6, 1, 6),
        ("country", None, None, 21, 2, 10.5),
        ("month", None, None, 21, 2, 10.5),
        ("store", "A", None, 15, 1, 15),
        ("store", "B", None, 6, 1, 6),
    ]


def test_sales_gaps_report_other_store_activity_and_ongoing_status(run):
    builder = Tills("SV")
    for store, day in [("A", 1), ("A", 3), ("A", 7), ("B", 4)]:
        builder.sell(1, store=store, at=f"2025-03-0{day} 12:00")
    assert values(run("silent_store_days", **builder.tables()).drop("country")) == [
        ("A", date(2025, 3, 4), date(2025, 3, 6), 3, 1, False),
        ("B", date(2025, 3, 5), date(2025, 3, 7), 3, 1, True),
    ]
