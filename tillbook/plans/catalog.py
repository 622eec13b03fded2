"""Definitions and schedules of the fourteen built-in reports."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from tillbook.plans.calendar import CADENCES
from tillbook.plans.spec import (
    OrderRule,
    ProductRule,
    RateRule,
    ReportSpec,
    StoreUsers,
    TicketRule,
    TillRule,
)
from tillbook.rules import CURRENCIES, FIXED_RATES, INVOICED, LEDGERS, NON_MERCHANDISE

# Store type for company-owned stores.
OWN_STORES = "TIENDAS_PROPIAS"

_INVOICED_BY_ORDER_DATE = TillRule(states=(INVOICED,), clock="order")


def _daily_report(country: str, country_name: str, **spec_kwargs) -> ReportSpec:
    return ReportSpec(
        name=f"report_{country.lower()}",
        country=country,
        country_name=country_name,
        currency=CURRENCIES[country],
        **spec_kwargs,
    )


SV = _daily_report(
    "SV",
    "El Salvador",
    model="till_stores",
    rate=RateRule("fixed", FIXED_RATES["SV"]),
    ticket=TicketRule(row_fallback="zero", total_fallback="zero"),
    unit_places=2,
)

MX = _daily_report(
    "MX",
    "México",
    model="till_stores",
    tills=TillRule(products=ProductRule(NON_MERCHANDISE["mx"], needs_category=True)),
    ticket=TicketRule(row_fallback="sales", total_fallback="zero"),
)
MX_ALL_UNITS = replace(MX, name="report_mx_all_units", tills=TillRule())

HN = _daily_report(
    "HN",
    "Honduras",
    model="till_branches",
    tills=replace(
        _INVOICED_BY_ORDER_DATE,
        products=ProductRule(NON_MERCHANDISE["hn"], needs_category=True),
    ),
    keep_channel=False,
    ticket=TicketRule(row_fallback="sales", total_fallback="zero"),
)
HN_ALL_UNITS = replace(
    HN,
    name="report_hn_all_units",
    tills=_INVOICED_BY_ORDER_DATE,
    keep_channel=True,
    ticket=TicketRule(row_fallback="sales"),
    required_periods=(),
)

BO = _daily_report(
    "BO",
    "Bolivia",
    model="till_users",
    tills=TillRule(states=(INVOICED,)),
    rate=RateRule("fixed", FIXED_RATES["BO"]),
    ticket=TicketRule(from_unrounded_usd=True),
    required_periods=("day",),
)
BO_MAPPED = replace(
    BO,
    name="report_bo_mapped",
    model="mapped_users",
    # The user ids of each store.
    stores=(
        StoreUsers("SANTA CRUZ", (2, 12)),
        StoreUsers("COCHABAMBA", (9, 13)),
        StoreUsers("LA PAZ", (6, 7)),
        StoreUsers("VENTURA MALL", (20,)),
    ),
    rate=RateRule("feed"),
    ticket=TicketRule(),
)

PE = _daily_report(
    "PE",
    "Perú",
    model="flat_invoices",
    growth="standard",
    total_growth="mean",
    required_periods=(),
    store_type=OWN_STORES,
)

VE = _daily_report(
    "VE",
    "Venezuela",
    model="movements",
    ticket=TicketRule(places=2),
    growth="closed_is_hundred",
    total_growth="mean",
    sales_places=0,
    number_style="dot",
    required_periods=(),
    store_type=OWN_STORES,
)

CR = _daily_report(
    "CR",
    "Costa Rica",
    model="ledger_documents",
    ledger=LEDGERS["CR"],
    growth="standard",
    unit_places=4,
    layout="year_over_year",
)

PA = _daily_report(
    "PA",
    "Panamá",
    model="journal_postings",
    ledger=LEDGERS["PA"],
    rate=RateRule("fixed", FIXED_RATES["PA"]),
    growth="absent_is_null",
    unit_places=4,
    layout="year_over_year",
)

GT = _daily_report(
    "GT",
    "Guatemala",
    model="tills_and_orders",
    tills=replace(
        _INVOICED_BY_ORDER_DATE, products=ProductRule(NON_MERCHANDISE["gt_pos"])
    ),
    orders=OrderRule(
        "confirmed_orders",
        ProductRule(NON_MERCHANDISE["gt_orders"], needs_category=True),
    ),
    rate=RateRule("table"),
    growth="closed_is_zero",
    unit_places=2,
    order_by="sales",
    layout="year_over_year",
)
GT_INVOICED_LINES = replace(
    GT,
    name="report_gt_invoiced_lines",
    orders=OrderRule("invoiced_lines", GT.tills.products),
    total_growth="mean",
)
GT_ALL_UNITS = replace(
    GT_INVOICED_LINES,
    name="report_gt_all_units",
    tills=_INVOICED_BY_ORDER_DATE,
    orders=OrderRule("invoiced_lines"),
)

SCHEDULE = {
    "daily": (BO, CR, GT, HN, MX, PA, PE, SV, VE),
    "fri_sun": (BO, CR, GT_INVOICED_LINES, HN, MX_ALL_UNITS, PA, PE, SV, VE),
    "monday": (CR, HN_ALL_UNITS, VE),
    "monthly": (BO_MAPPED, CR, GT_ALL_UNITS, HN, MX_ALL_UNITS, PA, SV, VE),
}
# Cadences whose emails are sent even when a period has no rows.
UNCHECKED_CADENCES = ("monday",)

REPORTS = {spec.name: spec for specs in SCHEDULE.values() for spec in specs}


class DueReport(NamedTuple):
    """A report scheduled for a given run date and cadence."""

    run_date: date
    cadence: str
    spec: ReportSpec


def due_reports(dates: Iterable[date]) -> list[DueReport]:
    """Return the reports due on the given dates. The same report may be due under multiple cadences."""
    return [
        DueReport(run_date, cadence, spec)
        for run_date in sorted(set(dates))
        for cadence, specs in SCHEDULE.items()
        if CADENCES[cadence](run_date)
        for spec in specs
    ]
