"""Tests for each country's business rules, using small inputs and hand-calculated expected values."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import (
    Tills,
    assert_same_rows,
    make_ledger_document,
    make_journal_entry,
    make_rate_feed_row,
    make_rate_table_row,
    values,
)
from tillbook.plans import catalog
from tillbook.plans.calendar import run_dates
from tillbook.plans.spec import ProductRule, TillRule
from tillbook.reports.rows import report_rows
from tillbook.rules import NON_MERCHANDISE
from tillbook.sources.tables import Sources

RUN_DATE = date(2025, 3, 16)
LAST_YEAR = "2024-03-15 12:00"
CR_SALES, PA_SALES = "41209501", "401001"
ONE_REPORT_PER_MODEL = {spec.model: spec for spec in catalog.REPORTS.values()}


@pytest.fixture
def day_rows(sources_of):
    """Return a function that computes a report's daily rows for March 15 from the given tables."""
    return lambda spec, **tables: report_rows(
        sources_of(**tables), spec, [RUN_DATE]
    ).where("period = 'day'")


def test_business_day_runs_from_5am_inclusive_to_5am_exclusive(day_rows):
    pos = Tills("SV")
    for amount, day_and_time in [
        (1, "15 04:59:59"),
        (10, "15 05:00"),
        (100, "16 04:59:59.5"),
        (1000, "16 05:00"),
    ]:
        pos.sell(amount, at=f"2025-03-{day_and_time}")
    assert values(day_rows(catalog.SV, **pos.tables()), "store", "sales") == [
        ("A", 110),
        ("Total", 110),
    ]


def test_usd_conversion_uses_full_precision_feed_rate(day_rows):
    rate = make_rate_feed_row(RUN_DATE, '{"rates": {"MXN": 20.000000004}}')
    df = day_rows(
        catalog.MX, fx_rate=[rate], **Tills("MX").sell(1_000_000_000).tables()
    )
    assert values(df, "sales_usd") == [(49_999_999.99,)] * 2


def test_units_are_rounded_per_receipt_and_truncated_in_total(day_rows):
    pos = Tills("SV").sell(1, "0.995").sell(1, "0.995").sell(1, "0.9", store="B")
    df = day_rows(catalog.SV, **pos.tables())
    assert values(df, "row_no", "store", "units") == [
        (1, "A", 2),
        (2, "B", 0.9),
        (None, "Total", 2),
    ]


@pytest.mark.parametrize(
    ("needs_category", "expected"), [(False, (5, 120)), (True, (2, 90))]
)
def test_coupons_count_as_sales_but_not_as_units(day_rows, needs_category, expected):
    pos = (
        Tills("MX")
        .sell(100, 2)
        .sell(-10, 1, category="Cupones")
        .sell(30, 3, category=None)
    )
    spec = replace(
        catalog.MX,
        tills=TillRule(products=ProductRule(NON_MERCHANDISE["mx"], needs_category)),
    )
    assert values(day_rows(spec, **pos.tables()), "units", "sales") == [expected] * 2


def test_user_sales_count_in_every_branch_except_channel(day_rows):
    users = [{"id": 1, "branches": ["SAN-PEDRO sula", "LA CEIBA", "CANAL MODERNO"]}]
    df = day_rows(catalog.HN, res_users=users, **Tills("HN").sell(100).tables())
    assert values(df, "store", "sales") == [
        ("La Ceiba", 100),
        ("San-Pedro Sula", 100),
        ("Total", 200),
    ]


def test_absolute_subtotals_are_converted_at_fixed_rate(day_rows):
    pos = (
        Tills("BO")
        .sell(1100)
        .sell(-30, user=2, store="a")
        .sell(50, store="B")
        .sell(9, user=3)
    )
    df = day_rows(catalog.BO, res_users=[{"id": 1}, {"id": 2}], **pos.tables())
    assert values(df, "store", "sales", "sales_usd") == [
        ("A", 1130, 100),
        ("B", 50, 4.42),
        ("Total", 1180, 104.42),
    ]


def test_unmapped_and_uninvoiced_users_are_grouped_under_null_store(day_rows):
    pos = (
        Tills("BO")
        .sell(10, user=2)
        .sell(20, user=12)
        .sell(5, user=1)
        .sell(99, user=6, state="draft")
    )
    df = day_rows(
        catalog.BO_MAPPED,
        res_users=[{"id": user_id} for user_id in (1, 2, 6, 12)],
        **pos.tables(),
    )
    assert values(df, "row_no", "store", "sales") == [
        (1, "SANTA CRUZ", 30),
        (2, None, 5),
        (None, "Total", 35),
    ]


def test_pos_and_sale_orders_are_summed_per_user_at_table_rate(day_rows):
    order = {
        "order_uid": 1,
        "date_order": "2025-03-15 12:00",
        "state": "sale",
        "product_id": 1,
    }
    df = day_rows(
        catalog.GT,
        **Tills("GT").sell(100, at=LAST_YEAR).sell(120).tables(),
        sale_order_line=[
            order
            | {
                "untaxed_amount_invoiced": 100,
                "x_studio_moneda": "USD",
                "currency_rate": "0.125",
            },
            order | {"untaxed_amount_invoiced": 80},
        ],
        res_users=[{"id": 1, "name_large": "Plaza", "bussiness_units": "PLAZA"}],
        fx_rate=[
            make_rate_table_row("2025-03-10", "0.12987"),
            make_rate_table_row("2025-03-20", "0.2"),
        ],
    )
    assert values(
        df.where("row_kind = 'store'"), "store", "sales_ly", "sales", "sales_usd"
    ) == [("PLAZA", 100, 1000, 129.9)]


@pytest.mark.parametrize(
    ("spec", "growth"), [(catalog.GT, 10), (catalog.GT_ALL_UNITS, 50)]
)
def test_total_growth_uses_summed_sales_or_mean_store_growth(day_rows, spec, growth):
    pos = (
        Tills("GT")
        .sell(100, at=LAST_YEAR)
        .sell(200)
        .sell(900, at=LAST_YEAR, user=2)
        .sell(900, user=2)
    )
    users = [{"id": 1, "name_large": "A"}, {"id": 2, "name_large": "B"}]
    df = day_rows(
        spec,
        res_users=users,
        fx_rate=[make_rate_table_row("2025-01-01", "0.5")],
        **pos.tables(),
    )
    assert values(df, "row_kind", "section", "row_no", "sales", "sales_growth") == [
        ("store", "stores", 1, 900, 0),
        ("store", "stores", 2, 200, 100),
        ("subtotal", "channel", None, 0, 0 if spec.total_growth == "sums" else None),
        ("subtotal", "stores", None, 1100, growth),
        ("total", None, None, 1100, growth),
    ]


def test_alias_maps_user_to_channel(day_rows):
    spec = replace(catalog.GT, channel_aliases=("Mayoreo",))
    df = day_rows(
        spec,
        res_users=[{"id": 1, "name_large": "Mayoreo"}],
        **Tills("GT").sell(5).tables(),
    )
    assert values(df.where("row_kind = 'store'"), "store", "section") == [
        ("CANAL MODERNO", "channel")
    ]


def test_sales_equal_invoices_minus_credit_notes_plus_journal_entries(day_rows):
    df = day_rows(
        catalog.CR,
        ledger_document=[
            make_ledger_document(
                "CR",
                1,
                [(CR_SALES, "T1", 10, 1000), ("other", "T1", 1, 7)],
                disc_prcnt=10,
            ),
            make_ledger_document(
                "CR", 1, [(CR_SALES, "T1", 2, 200)], kind="14", disc_prcnt=10
            ),
            make_ledger_document(
                "CR",
                2,
                [(CR_SALES, "BOD001", 1, "0.05"), (CR_SALES, "unlisted", 1, "0.05")],
                disc_prcnt=10,
            ),
        ],
        journal_entry=[make_journal_entry("CR", 1, "30", [(CR_SALES, "T1", 20, 50)])],
        business_units=[
            {"country": "CR", "col0": "T1", "col1": name}
            for name in ("Plaza", "Plaza anexo")
        ],
        fx_rate=[make_rate_feed_row("2025-03-16", '{"rates": {"CRC": 500}}')],
    )
    assert values(
        df.where("row_kind = 'store'"), "store", "sales", "units", "sales_usd"
    ) == [
        ("CANAL MODERNO", 0.1, 2, 0),
        ("Plaza", 750, 8, 1.5),
    ]


def test_journal_counts_each_document_line_once_net_of_prorated_discount(day_rows):
    df = day_rows(
        catalog.PA,
        ledger_document=[
            make_ledger_document(
                "PA",
                1,
                [(PA_SALES, None, 1, total) for total in (100, 200, 300)],
                disc_sum=30,
            ),
            make_ledger_document("PA", 7, [(PA_SALES, None, 1, 100)], disc_sum=10),
            make_ledger_document(
                "PA", 7, [(PA_SALES, None, 1, 40)], kind="14", disc_sum=4
            ),
        ],
        journal_entry=[
            make_journal_entry(
                "PA", 1, "13", [(PA_SALES, "B", 0, 1), (PA_SALES, "A", 0, 1)], source=1
            ),
            make_journal_entry("PA", 2, "13", [(PA_SALES, "B", 0, 1)], source=7),
            make_journal_entry("PA", 3, "14", [(PA_SALES, "B", 1, 0)], source=7),
            make_journal_entry(
                "PA", 4, "30", [(PA_SALES, "C", 0, 80)], day="2024-03-15"
            ),
        ],
        business_units=[
            {"country": "PA", "col2": code, "col1": code} for code in "ABC"
        ],
    )
    assert values(
        df.where("row_kind = 'store'"), "store", "sales", "sales_ly", "sales_growth"
    ) == [
        ("A", 570, 0, 100),
        ("B", 54, 0, 100),
        ("C", 0, 80, None),
    ]


def test_movement_report_uplifts_store_tickets_and_excludes_closed_branches(day_rows):
    sale = {"id": 1, "c_localidad": "L1", "c_concepto": "VEN", "f_fecha": "2025-03-15"}
    df = day_rows(
        catalog.VE,
        branch_movement=[
            sale | {"total": 100},
            sale | {"total": 200},
            sale | {"total": 9, "c_localidad": "L2", "f_fecha": "2024-03-15"},
        ],
        business_units=[
            {"country": "VE", "col0": code, "col1": code} for code in ("L1", "L2")
        ],
    )
    assert values(df, "store", "ticket", "store_type") == [
        ("L1", 168, "TIENDAS_PROPIAS"),
        ("Total", 300, "TIENDAS_PROPIAS"),
    ]


def test_store_with_null_label_is_not_matched_across_years(day_rows):
    invoices = [
        {
            "store_name": "T1",
            "store_departament": label,
            "document_date": day,
            "total_price": price,
        }
        for label in ("Lima", None)
        for day, price in (("2025-03-15", 30), ("2024-03-15", 20))
    ]
    df = day_rows(catalog.PE, flat_invoice=invoices)
    assert values(df, "row_no", "sales", "sales_ly", "sales_growth") == [
        (1, 30, 20, 50),
        (2, 30, 0, 100),
        (3, 0, 20, -100),
        (None, 60, 40, 16.67),
    ]


@pytest.mark.parametrize(
    "spec", ONE_REPORT_PER_MODEL.values(), ids=ONE_REPORT_PER_MODEL
)
def test_batched_run_dates_match_separate_runs(spark, hostile_dir, spec):
    sources = Sources(spark, hostile_dir)
    dates_to_check = [date(2025, 3, 1), RUN_DATE]
    batched_df = report_rows(sources, spec, run_dates("2025-02-20", "2025-03-20"))
    assert_same_rows(
        batched_df.where(batched_df.run_date.isin(dates_to_check)),
        report_rows(sources, spec, dates_to_check),
    )
