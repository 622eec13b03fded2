"""Tests for exactly-once delivery of the report email for each cadence."""

from datetime import date

import pytest

from tests.support import (
    Tills,
    list_data_files,
    get_delivery_file,
    make_rate_feed_row,
    parse_html_tables,
    values,
    write_sources,
)
from tillbook.plans import catalog
from tillbook.reports.deliveries import Deliveries
from tillbook.reports.outbox import Outbox
from tillbook.reports.runs import deliver_pending
from tillbook.sources.tables import Sources

SV_SUNDAY_REPORTS = [
    due for due in catalog.due_reports([date(2025, 3, 16)]) if due.spec == catalog.SV
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a sale of the given amount and then runs any pending deliveries."""
    pos_data = Tills("SV")

    def add_sale_and_deliver(amount: int, due=SV_SUNDAY_REPORTS) -> list[tuple]:
        sources = Sources(
            spark, write_sources(tmp_path / "in", **pos_data.sell(amount).tables())
        )
        deliveries_df, _ = deliver_pending(
            Outbox(spark, tmp_path / "out"), sources, due
        )
        return values(deliveries_df, "cadence", "status", "mtd_sales")

    return add_sale_and_deliver


@pytest.mark.parametrize(
    "stop", [KeyboardInterrupt, OSError], ids=["killed", "write error"]
)
@pytest.mark.parametrize("step", ["_record", "_write_files"])
def test_retry_after_failure_is_idempotent(deliver, tmp_path, monkeypatch, step, stop):
    original_method = getattr(Deliveries, step)

    def fail_once(*args) -> None:
        original_method(*args)
        monkeypatch.setattr(Deliveries, step, original_method)
        raise stop

    monkeypatch.setattr(Deliveries, step, fail_once)
    try:
        deliver(10)
    except KeyboardInterrupt:
        pass
    files_before = list_data_files(tmp_path / "out")
    assert deliver(5) == [("daily", "ok", 10), ("fri_sun", "ok", 10)]
    assert files_before <= list_data_files(tmp_path / "out")
    for cadence in ("daily", "fri_sun"):
        day_table, _ = parse_html_tables(
            get_delivery_file(tmp_path / "out", "2025-03-16", cadence, "SV")
        ).values()
        assert day_table[1][2] == "10.00"


def test_later_cadence_reuses_figures_from_first_delivery(deliver):
    assert deliver(10, SV_SUNDAY_REPORTS[:1]) == [("daily", "ok", 10)]
    assert deliver(5) == [("daily", "ok", 10), ("fri_sun", "ok", 10)]


@pytest.mark.parametrize(
    ("first_rate", "later_rate", "status"), [(0, 20, "no_rate"), (20, 0, "ok")]
)
def test_later_cadence_reuses_status_from_first_delivery(
    spark, tmp_path, first_rate, later_rate, status
):
    peru_reports = [
        due
        for due in catalog.due_reports([date(2025, 3, 16)])
        if due.spec == catalog.PE
    ]
    for rate, due in ((first_rate, peru_reports[:1]), (later_rate, peru_reports)):
        source_dir = write_sources(
            tmp_path / f"in-{rate}",
            fx_rate=[
                make_rate_feed_row("2025-03-16", f'{{"rates": {{"PEN": {rate}}}}}')
            ],
        )
        deliveries_df, _ = deliver_pending(
            Outbox(spark, tmp_path / "out"), Sources(spark, source_dir), due
        )
    assert values(deliveries_df, "cadence", "status") == [
        ("daily", status),
        ("fri_sun", status),
    ]
