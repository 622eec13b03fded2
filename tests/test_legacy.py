"""Tests that reconciliation attributes each legacy email discrepancy to the right cause, with hand-calculated amounts."""

from datetime import date

import pytest

from tests.support import (
    Tills,
    make_ledger_document,
    make_journal_entry,
    make_rate_table_row,
)
from tillbook.plans import catalog
from tillbook.reports.legacy import (
    CAUSES,
    reconcile_with_legacy,
    legacy_figures_comparison,
)

PA_SALES_ACCOUNT = "401001"


@pytest.fixture
def bridge(sources_of):
    """Return a helper that reconciles a report's daily values by (store, measure), omitting zero and null amounts."""

    def reconcile(spec, **tables):
        reconciliation_df = reconcile_with_legacy(
            sources_of(**tables), spec, date(2025, 3, 16)
        )
        return {
            (row.store, row.measure): {
                name: row[name] for name in ("rebuilt", *CAUSES, "mailed") if row[name]
            }
            for row in reconciliation_df.where(
                "period = 'day' AND row_kind <> 'subtotal'"
            ).collect()
        }

    return reconcile


def test_late_rows_date_bounds_and_join_duplication_for_multi_store_user(bridge):
    pos_data = Tills("BO").sell(100).sell(50, store="B")
    pos_data.sell(7, loaded_at="2025-03-16 13:00:01").sell(
        3, at="2025-03-16 04:59:59.5"
    )
    result = bridge(catalog.BO, res_users=[{"id": 1}], **pos_data.tables())
    assert result["A", "sales"] == dict(
        rebuilt=110, late_rows=-7, date_bounds=-3, join_duplication=100, mailed=200
    )
    assert result["B", "sales"] == dict(rebuilt=50, join_duplication=50, mailed=100)


def test_user_with_pos_and_sale_orders_duplicates_prior_year_sales(bridge):
    order = {
        "order_uid": 1,
        "date_order": "2025-03-15 12:00",
        "state": "sale",
        "product_id": 1,
    }
    result = bridge(
        catalog.GT,
        **Tills("GT").sell(100, at="2024-03-15 12:00").sell(120).tables(),
        sale_order_line=[order | {"untaxed_amount_invoiced": 30}],
        res_users=[{"id": 1, "name_large": "A", "bussiness_units": "A"}],
        fx_rate=[make_rate_table_row("2025-03-01", "0.13")],
    )
    assert result["A", "sales"] == dict(rebuilt=150, mailed=150)
    assert result["A", "sales_ly"] == dict(
        rebuilt=100, join_duplication=100, mailed=200
    )
    assert result["A", "sales_growth"] == dict(
        rebuilt=50, join_duplication=-75, mailed=-25
    )


def test_discount_join_key_collision_and_closed_store_reassignment(bridge):
    result = bridge(
        catalog.PA,
        ledger_document=[
            make_ledger_document(
                "PA", 7, [(PA_SALES_ACCOUNT, None, 1, 100)], disc_sum=10
            ),
            make_ledger_document(
                "PA", 7, [(PA_SALES_ACCOUNT, None, 1, 40)], kind="14", disc_sum=4
            ),
        ],
        journal_entry=[
            make_journal_entry(
                "PA", 1, "13", [(PA_SALES_ACCOUNT, "A", 0, 90)], source=7
            ),
            make_journal_entry(
                "PA", 2, "14", [(PA_SALES_ACCOUNT, "A", 36, 0)], source=7
            ),
            make_journal_entry(
                "PA", 3, "30", [(PA_SALES_ACCOUNT, "B", 0, 80)], day="2024-03-15"
            ),
        ],
        business_units=[{"country": "PA", "col2": code, "col1": code} for code in "AB"],
    )
    assert result["A", "sales"] == dict(rebuilt=54, join_duplication=54, mailed=108)
    assert result["B", "sales_ly"] == dict(rebuilt=80, closed_store_moved=-80)
    assert result["CANAL MODERNO", "sales_ly"] == dict(closed_store_moved=80, mailed=80)


def test_inclusive_end_date_and_duplicate_location_lookup(bridge):
    sale = {"c_localidad": "L1", "c_concepto": "VEN"}
    result = bridge(
        catalog.VE,
        branch_movement=[
            sale | {"f_fecha": "2025-03-15", "total": 100},
            sale | {"f_fecha": "2025-03-16", "total": 5},
        ],
        business_units=[
            {"country": "VE", "col0": "L1", "col1": name} for name in "AAB"
        ],
    )
    assert result["Total", "sales"] == dict(
        rebuilt=100, date_bounds=5, repeated_lookup=105, mailed=210
    )


def test_legacy_total_truncates_amounts_in_the_millions(bridge):
    users = [{"id": user_id, "branches": ["A"]} for user_id in (1, 2)]
    result = bridge(
        catalog.HN,
        res_users=users,
        **Tills("HN").sell(1234567).sell(1000, user=2).tables(),
    )
    assert result["Total", "sales"] == dict(
        rebuilt=1235567, misread_total=-1233333, mailed=2234
    )
    assert result["Total", "ticket"]["mailed"] == 1117


def test_legacy_monday_total_truncates_amounts_in_the_millions(bridge):
    pos_data = Tills("HN").sell(1_234_567).sell(1_000, user=2)
    users = [{"id": 1, "branches": ["A"]}, {"id": 2, "branches": ["B"]}]
    total = bridge(catalog.HN_ALL_UNITS, res_users=users, **pos_data.tables())[
        "Total", "sales"
    ]
    assert total == dict(rebuilt=1_235_567, misread_total=-1_233_333, mailed=2_234)


def test_legacy_email_is_not_sent_before_first_rate_table_entry(bridge):
    tables = Tills("GT").sell(100).tables() | {
        "res_users": [{"id": 1, "name_large": "A"}]
    }
    result = bridge(
        catalog.GT, fx_rate=[make_rate_table_row("2025-03-17", "0.13")], **tables
    )
    assert result["A", "sales"] == dict(rebuilt=100, mail_not_sent=-100)
