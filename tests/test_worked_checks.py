"""Tests for data quality checks, conversions and report variants, using hand-calculated expected values."""

from datetime import date, timedelta

import pytest

from tests.support import (
    Tills,
    make_ledger_document,
    make_journal_entry,
    make_rate_feed_row,
    make_rate_table_row,
    values,
    write_sources,
)
from tillbook.cli import JOBS

MARCH, DAY = date(2025, 3, 1), date(2025, 3, 15)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_sources(tmp_path, **tables))


def make_sale_movement(total, day="2025-03-15", **overrides) -> dict:
    return {
        "c_localidad": "L",
        "c_concepto": "VEN",
        "f_fecha": day,
        "total": total,
    } | overrides


def test_late_arriving_line_restates_daily_sales(run):
    builder = (
        Tills("SV")
        .sell(10, loaded_at="2025-03-16 13:00")
        .sell(5, loaded_at="2025-03-18 13:00:01")
    )
    result_df = run("late_row_restatement", **builder.sell(7, store="B").tables())
    assert values(result_df) == [("SV", "A", DAY, 10, 15, 1, 2, 1, date(2025, 3, 19))]


def test_numbers_are_formatted_by_country_locale(run):
    invoices = [
        {
            "store_name": store,
            "document_date": "2025-03-15",
            "total_price": price,
            "total_quantity": quantity,
        }
        for store, price, quantity in [("A", 1234.5, 0.5), ("B", -234.5, -0.0004)]
    ]
    result_df = run(
        "report_display_table",
        flat_invoice=invoices,
        branch_movement=[make_sale_movement(1234.5, cantidad=1000.1255)],
    )
    assert values(result_df.drop("sale_date")) == [
        ("PE", "A", "1,234.50", "0.5", "123.45%"),
        ("PE", "B", "-234.50", "0", "-23.45%"),
        ("VE", "L", "1.235", "1.000,126", "100,00%"),
    ]


def test_guatemala_report_adds_usd_orders_to_pos_sales(run):
    builder = (
        Tills("GT")
        .sell(100, 2)
        .sell(20, 5, category="Cupones")
        .sell(50, at="2024-03-15 12:00")
    )
    order = {
        "id": 1,
        "order_id": 1,
        "order_uid": 1,
        "product_id": 1,
        "date_order": "2025-03-15 12:00",
    }
    order |= {
        "x_studio_moneda": "USD",
        "currency_rate": 0.125,
        "untaxed_amount_invoiced": 10,
        "qty_invoiced": 1,
    }
    result_df = run(
        "report_gt",
        sale_order_line=[
            order | {"state": "sale"},
            order | {"id": 2, "state": "draft"},
        ],
        res_users=[{"id": 1, "name_large": "Centro", "bussiness_units": "centro"}],
        fx_rate=[
            make_rate_table_row("2025-03-14", 0.12996),
            make_rate_table_row("2025-03-17", 0.5),
        ],
        **builder.sell(999, state="paid").tables(),
    )
    expected = ("CENTRO", "stores", 1, 200, 50, 3, 1, 26, 6.5, 300, 200)
    assert values(result_df) == [("day", *expected), ("mtd", *expected)]


def test_mexico_all_units_report_includes_coupons_and_uncategorised_lines(run):
    builder = (
        Tills("MX")
        .sell(100, 2, category="Cupones")
        .sell(51, 0.495, category=None, state="draft")
    )
    result_df = run(
        "report_mx_all_units",
        fx_rate=[make_rate_feed_row("2025-03-16", '{"rates": {"MXN": 20}}')],
        **builder.tables(),
    )
    assert values(result_df.where("period = 'day'").drop("period")) == [
        ("store", "A", 1, 151, 7.55, 3, 2, 76, 4),
        ("total", "Total", None, 151, 7.55, 3, 2, 76, 4),
    ]


def test_category_is_flagged_when_merchandise_rules_disagree(run):
    builder = (
        Tills("HN")
        .sell(1, 2, category="BOLSA")
        .sell(1, 3, category="Cupones")
        .sell(1, 4, category="cupones")
    )
    assert values(
        run("merchandise_rule_comparison", **builder.tables()).drop("country", "month")
    ) == [
        ("BOLSA", 1, 1, 2, 2, 2, 0, 2, True),
        ("Cupones", 1, 1, 3, 0, 0, 3, 0, True),
        ("cupones", 1, 1, 4, 4, 4, 4, 4, False),
    ]


def test_referential_integrity_distinguishes_null_orphaned_and_unused_keys(run):
    result_df = run(
        "reference_integrity",
        pos_order=[{"id": 1}, {"id": 2}],
        pos_order_line=[
            {"id": line_id, "order_id": order_id}
            for line_id, order_id in enumerate([1, 1, None, 9, 9])
        ],
        ledger_document=[make_ledger_document("CR", 7, [])],
        journal_entry=[
            make_journal_entry("CR", 1, "14", [], 7),
            make_journal_entry("PA", 2, "13", [], 7),
            make_journal_entry("CR", 3, "24", [], 7),
        ],
    )
    counts_by_foreign_key = {
        foreign_key: counts for foreign_key, *counts in values(result_df)
    }
    assert len(counts_by_foreign_key) == 8
    assert counts_by_foreign_key["pos_order_line.order_id"] == [5, 1, 2, 1, 1]
    assert counts_by_foreign_key["journal_entry.created_by"] == [2, 0, 2, 2, 1]


def test_duplicates_must_match_on_all_columns(run):
    movements = [
        *[make_sale_movement(10)] * 3,
        make_sale_movement(10, loaded_at="2025-04-01"),
        make_sale_movement(4, None),
    ]
    result_df = run("repeated_rows_audit", branch_movement=movements)
    assert values(result_df.drop("table_name")) == [
        ("VE", MARCH, 4, 40, 2, 20, 3),
        ("VE", None, 1, 4, 0, 0, 1),
    ]


def test_columns_are_profiled_by_data_type(run):
    movements = [
        make_sale_movement(-1, c_localidad="  "),
        make_sale_movement(0, "2025-03-01", c_localidad="\t"),
        make_sale_movement(None, None),
    ]
    result_df = run("source_validation", branch_movement=movements).where(
        "table_name = 'branch_movement'"
    )
    profiles = {column: profile for _, column, *profile in values(result_df)}
    assert profiles["c_localidad"] == [3, 0, 1, 0, None, None]
    assert profiles["total"] == [3, 1, 0, 1, None, None]
    assert profiles["f_fecha"] == [3, 1, 0, 0, MARCH, DAY]


def test_store_label_variants_resolve_to_most_frequent_spelling(run):
    builder = Tills("HN")
    for store in ["PLAZA  LEON", "plaza león", "plaza león", "2DO-peña"]:
        builder.sell(1, store=store)
    assert values(
        run("store_label_variants", **builder.tables()).drop(
            "country", "sales", "upper_label"
        )
    ) == [
        ("2DO-peña", 1, "2do-Peña", "2DO-PEÑA", 1, "2DO-peña"),
        ("PLAZA  LEON", 1, "Plaza  Leon", "PLAZA LEON", 2, "plaza león"),
        ("plaza león", 2, "Plaza León", "PLAZA LEON", 2, "plaza león"),
    ]


def test_numeric_strings_are_parsed_by_country_locale(run):
    result_df = run(
        "typed_ingest",
        flat_invoice=[{"gross_text": " 1,234,567.895 ", "discount_text": "12.5%%"}],
        branch_movement=[
            make_sale_movement(1, gross_text="-1.234.567,895", discount_text="12,5%")
        ],
    )
    assert values(result_df.drop("doc", "sale_date")) == [
        ("PE", 1_234_567.9, True, 0, False),
        ("VE", -1_234_567.9, True, 12.5, True),
    ]


def test_currency_depreciation_turns_local_growth_into_usd_decline(run):
    rates = [
        make_rate_feed_row("2024-03-31", '{"rates": {"VES": 10}}'),
        make_rate_feed_row("2025-03-20", '{"rates": {"VES": 40}}'),
    ]
    rates.append(make_rate_feed_row("2025-03-31", '{"rates": {"VES": 0}}'))
    result_df = run(
        "constant_currency_growth",
        fx_rate=rates,
        branch_movement=[
            make_sale_movement(1000, "2024-03-15"),
            make_sale_movement(3000),
        ],
    )
    assert values(result_df) == [("L", MARCH, 3000, 1000, 75, 100, 25, -25, 200, -75)]


def test_group_sales_convert_each_day_at_as_of_rate(run):
    result_df = run(
        "group_sales_usd",
        fx_rate=[make_rate_feed_row("2025-03-10", '{"rates": {"VES": 40}}')],
        branch_movement=[
            make_sale_movement(500, "2025-03-09"),
            make_sale_movement(1200),
        ],
        **Tills("BO").sell(113).sell(999, state="draft").tables(),
    )
    assert values(result_df) == [
        ("BO", MARCH, 113, 10, 0, 25),
        ("VE", MARCH, 1700, 30, 1, 75),
    ]


def test_fixed_rate_is_compared_with_next_day_feed_rate(run):
    builder = Tills("BO").sell(113).sell(999, at="2025-03-14 12:00")
    result_df = run(
        "rate_source_gap",
        fx_rate=[make_rate_feed_row("2025-03-16", '{"rates": {"BOB": 5.65}}')],
        **builder.tables(),
    )
    assert values(result_df) == [("BO", MARCH, 1, 113, 10, 20, -50)]


def test_products_sharing_three_baskets_are_grouped_transitively(run):
    baskets = [(1, 2)] * 3 + [(2, 3)] * 3 + [(3, 4)] * 2 + [(5, 6)] * 3
    lines = [
        {
            "id": 10 * order_id + product_id,
            "order_id": order_id,
            "product_id": product_id,
            "qty": 1,
        }
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    result_df = run("product_affinity_groups", pos_order_line=lines * 2)
    assert values(result_df) == [
        (1, 1, 1, 3),
        (2, 2, 1, 3),
        (3, 1, 1, 3),
        (5, 1, 5, 2),
        (6, 1, 5, 2),
    ]


def test_anomaly_must_exceed_five_deviations_from_weekday_baseline(run):
    builder = Tills("SV")
    for weeks_ago, amount in enumerate([111, 90, 98, 99, 100, 100, 101, 102, 103]):
        builder.sell(amount, at=f"{DAY - timedelta(weeks=weeks_ago)} 12:00")
    assert values(run("store_sales_anomalies", **builder.tables())) == [
        ("SV", "A", DAY, 111, 9, 100, 2, "high")
    ]
