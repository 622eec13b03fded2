"""Tests that source slices contain exactly the rows their reports need, regardless of how IDs are assigned."""

from datetime import date

import pytest

from tests.support import (
    Tills,
    assert_same_rows,
    make_ledger_document,
    make_journal_entry,
    rows_read,
    values,
)
from tillbook.facts import reported_tills
from tillbook.facts.journal import prefilter_posted_documents
from tillbook.facts.reported_tills import (
    build_long_range_pos_views,
    get_reported_pos_lines,
    with_pos_slices,
)
from tillbook.plans import catalog
from tillbook.plans.calendar import Calendar, run_dates
from tillbook.reports.rows import build_report_calendar
from tillbook.reports.runs import run_reports
from tillbook.sources.schemas import LINE_ORDER_FK, ORDER_SESSION_FK

RUN_DATES = [date(2025, 3, 16)]
MANY_DATES = run_dates("2024-10-02", "2025-03-16")
LONG_CALENDARS = {
    spec: build_report_calendar(spec, MANY_DATES)
    for spec in (catalog.BO, catalog.GT, catalog.HN, catalog.MX, catalog.SV)
}


def generate_scattered_pos_tables() -> dict[str, list[dict]]:
    """Generate alternating MX and HN receipts with sparse IDs that are uncorrelated with time.

    Each country has 40 receipts in the reporting month.
    """
    pos = Tills("MX")
    for i in range(400):
        pos.country = ("MX", "HN")[i % 2]
        pos.sell(1, at="2024-08-15 12:00" if i % 5 else "2025-03-15 12:00")
    for order, line in zip(pos.orders, pos.lines):
        order["id"] = line["order_id"] = order["id"] * 10**6
    return pos.tables()


@pytest.mark.parametrize(
    ("specs", "orders"),
    [([catalog.MX], 40), ([catalog.HN], 80), ([catalog.MX, catalog.HN], 80)],
)
def test_pos_slices_exclude_other_months_when_ids_are_scattered(
    sources_of, specs, orders
):
    """A report using order timestamps needs the month's orders from all countries, as it filters on line country."""
    calendars = {spec: build_report_calendar(spec, RUN_DATES) for spec in specs}
    sliced_sources = with_pos_slices(
        sources_of(**generate_scattered_pos_tables()), calendars
    )
    assert sliced_sources["pos_order_line"].count() == 40 * len(specs)
    assert sliced_sources["pos_order"].count() == orders


def test_prefilter_keeps_only_documents_referenced_by_entries_in_period(sources_of):
    documents = [
        make_ledger_document(country, doc_entry, [])
        for country in ("CR", "PA")
        for doc_entry in range(100)
    ]
    entries = [
        make_journal_entry(
            "PA", key, "13", [], key, "2024-08-15" if key % 2 else "2025-03-15"
        )
        for key in range(100)
    ]
    sources = sources_of(ledger_document=documents, journal_entry=entries)
    filtered_df = prefilter_posted_documents(sources, "PA", [Calendar(RUN_DATES)])[
        "ledger_document"
    ]
    assert values(filtered_df, "country", "doc_entry") == [
        ("PA", doc_entry) for doc_entry in range(0, 100, 2)
    ]


def test_report_joins_only_its_own_orders_from_shared_slices(sources_of, monkeypatch):
    order_counts = []
    original_join_orders = reported_tills.join_orders

    def spy_join_orders(lines, orders, *args):
        order_counts.append(orders.count())
        return original_join_orders(lines, orders, *args)

    monkeypatch.setattr(reported_tills, "join_orders", spy_join_orders)
    tables = generate_scattered_pos_tables()
    tables["pos_order_line"].append(
        tables["pos_order_line"][0] | {"id": 0, "country": "HN"}
    )
    calendars = {
        spec: build_report_calendar(spec, RUN_DATES)
        for spec in (catalog.MX, catalog.HN)
    }
    shared_sources = with_pos_slices(sources_of(**tables), calendars)
    assert [
        get_reported_pos_lines(shared_sources, *report).count()
        for report in calendars.items()
    ] == [40, 41]
    assert order_counts == [40, 41]


def test_long_date_range_is_read_without_checkpointing(sources_of, monkeypatch):
    monkeypatch.setattr(
        "tillbook.sources.tables.checkpoint",
        lambda df: pytest.fail("a slice was stored"),
    )
    dates = run_dates("2024-10-02", "2025-03-16")
    calendars = {
        spec: build_report_calendar(spec, dates) for spec in (catalog.MX, catalog.HN)
    }
    shared_sources = with_pos_slices(
        sources_of(**generate_scattered_pos_tables()), calendars
    )
    assert [
        get_reported_pos_lines(shared_sources, *report).count()
        for report in calendars.items()
    ] == [40, 40]


def test_long_range_reports_share_key_range_and_hot_key_scans(spark, sources_of):
    tables = generate_scattered_pos_tables()
    tables["pos_order_line"] *= 3
    sources = sources_of(**tables)

    def build_plan(report_sources, spec) -> None:
        get_reported_pos_lines(
            report_sources,
            spec,
            LONG_CALENDARS[spec],
            by_store=spec.tills.clock == "line",
        )

    with rows_read(spark) as stage_row_counts:
        assert not run_reports(
            sources, dict.fromkeys(LONG_CALENDARS, MANY_DATES), build_plan
        )
    assert sorted(filter(None, stage_row_counts)) == [400, 400, 1_200, 1_200]


def test_shared_scans_return_same_lines_as_standalone_long_range_reports(sources_of):
    """Cover duplicate lines and orders, null IDs and dates, a line/order country mismatch, and no Bolivian lines."""
    tables = generate_scattered_pos_tables()
    lines, orders = tables["pos_order_line"], tables["pos_order"]
    edge_cases = [
        {},
        {"order_id": None},
        {"order_id": -7},
        {"product_id": None},
        {"create_date": None},
        {"country": "GT"},
    ]
    lines += [line | overrides for line in lines[:10] for overrides in edge_cases] + [
        lines[0] | {"country": "SV", "order_id": None}
    ]
    orders += [
        orders[0],
        orders[5] | {"id": -7},
        orders[5] | {"id": None},
        orders[5] | {"create_date": None},
    ]
    sources = sources_of(**tables)
    views = build_long_range_pos_views(sources, LONG_CALENDARS)
    for spec, calendar in LONG_CALENDARS.items():
        assert_same_rows(
            *(
                get_reported_pos_lines(report_sources, spec, calendar, how="left")
                for report_sources in (views[spec], sources)
            )
        )


def test_each_long_range_report_has_its_own_key_ranges_and_hot_keys(sources_of):
    pos = Tills("MX")
    for _ in range(10_000):
        pos.sell(1)
    pos.lines += [pos.lines[6] | {"country": "SV"}] * 300
    views = build_long_range_pos_views(sources_of(**pos.tables()), LONG_CALENDARS)
    sv_view = views[catalog.SV]
    mx_view = views[catalog.MX]
    assert (
        values(sv_view["pos_order"], "id") == [(7,)]
        and mx_view["pos_order"].count() == 10_000
    )
    assert (
        sv_view.hot_keys(LINE_ORDER_FK),
        mx_view.hot_keys(LINE_ORDER_FK),
        mx_view.hot_keys(ORDER_SESSION_FK),
    ) == ([7], [], [1])
