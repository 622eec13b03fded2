"""Store report specification, covering all settings that vary by country."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from typing import Literal

from tillbook.functions.formats import NumberStyle
from tillbook.functions.measures import GrowthPolicy, TicketFallback
from tillbook.plans.calendar import PERIODS, Period, WindowRule
from tillbook.rules import (
    CURRENCIES,
    CUTOFF_HOUR,
    TABLE_RATE_CURRENCY,
    TICKET_UPLIFT,
    CategoryList,
    LedgerRules,
)

# Determines the sales source and row grain; each model is implemented in ``tillbook.reports.figures``.
Model = Literal[
    "till_stores",
    "till_branches",
    "till_users",
    "mapped_users",
    "tills_and_orders",
    "flat_invoices",
    "movements",
    "ledger_documents",
    "journal_postings",
]
TILL_MODELS = (
    "till_stores",
    "till_branches",
    "till_users",
    "mapped_users",
    "tills_and_orders",
)
LEDGER_MODELS = ("ledger_documents", "journal_postings")
MODELS_WITHOUT_INVOICES = (*LEDGER_MODELS, "tills_and_orders")
# Models whose source table has no ``country`` column, mapped to the country that table covers.
SINGLE_COUNTRY_MODELS = {
    "flat_invoices": "PE",
    "movements": "VE",
    "tills_and_orders": "GT",
}


@dataclass(frozen=True)
class ProductRule:
    """Categories excluded from unit counts, and whether to drop lines without a category."""

    non_merchandise: CategoryList = CategoryList()
    needs_category: bool = False


@dataclass(frozen=True)
class TillRule:
    """POS line filters and the timestamp used for the business date. Empty ``states`` allows any state."""

    states: tuple[str, ...] = ()
    clock: Literal["line", "order"] = "line"
    products: ProductRule = ProductRule()


@dataclass(frozen=True)
class OrderRule:
    """Whether sales orders are evaluated at header level (date, user, state) or at line level."""

    basis: Literal["confirmed_orders", "invoiced_lines"] = "confirmed_orders"
    products: ProductRule = ProductRule()


@dataclass(frozen=True)
class StoreUsers:
    """A store and the user ids whose sales are attributed to it."""

    store: str
    users: tuple[int, ...]


@dataclass(frozen=True)
class RateRule:
    """USD exchange rate source: the run date's feed, the latest table rate, or a fixed ``per_usd``."""

    source: Literal["feed", "table", "fixed"] = "feed"
    per_usd: Decimal | None = None


@dataclass(frozen=True)
class TicketRule:
    """Average ticket rounding, and fallback values for store rows and totals with no invoices."""

    row_fallback: TicketFallback = "null"
    total_fallback: TicketFallback = "null"
    places: Literal[0, 1, 2] = 0
    from_unrounded_usd: bool = False
    uplift: Decimal = TICKET_UPLIFT


@dataclass(frozen=True, kw_only=True)
class ReportSpec:
    """Configuration for a single report.

    Attributes:
        name: Report name, used for its output directories.
        country: Value of the sources' ``country`` column. Flat invoices, movements and sales orders lack this
            column, so the models that read them support only the country those tables cover.
        country_name: Country display name for the email subject.
        currency: Local currency code, as used in the exchange rate feed.
        model: Sales source model.
        tills: POS line rules, for the models that read POS data.
        orders: Sales order rules, for ``tills_and_orders``.
        ledger: Accounts and cost centres, for ``ledger_documents`` and ``journal_postings``.
        stores: Store-to-user mapping, for ``mapped_users``.
        channel_aliases: Additional user labels mapped to the non-store channel, for ``tills_and_orders``.
        keep_channel: Whether to include the non-store channel.
        cutoff_hour: Hour at which the business day starts for POS and sales orders.
        window_rule: Rule that determines the period boundaries.
        rate: USD conversion settings.
        ticket: Average ticket settings.
        growth: Year-over-year growth policy. If None, prior-year data is not read.
        total_growth: Whether total growth is computed from summed values or as the mean of row-level growth.
        sales_places: Decimal places for row-level sales in local currency.
        unit_places: Decimal places for row-level units.
        order_by: Whether rows are numbered by store or by descending sales.
        layout: Either two tables with average tickets, or six year-over-year tables for stores and channel.
        number_style: Thousands separator used in the email.
        required_periods: Periods that must have rows for the email to be sent.
        store_type: Tag added to the output rows.
    """

    name: str
    country: str
    country_name: str
    currency: str
    model: Model
    tills: TillRule = TillRule()
    orders: OrderRule = OrderRule()
    ledger: LedgerRules | None = None
    stores: tuple[StoreUsers, ...] = ()
    channel_aliases: tuple[str, ...] = ()
    keep_channel: bool = True
    cutoff_hour: int = CUTOFF_HOUR
    window_rule: WindowRule = "standard"
    rate: RateRule = RateRule()
    ticket: TicketRule = TicketRule()
    growth: GrowthPolicy | None = None
    total_growth: Literal["sums", "mean"] = "sums"
    sales_places: Literal[0, 1, 2] = 2
    unit_places: Literal[0, 1, 2, 3, 4] = 0
    order_by: Literal["store", "sales"] = "store"
    layout: Literal["ticket", "year_over_year"] = "ticket"
    number_style: NumberStyle = "comma"
    required_periods: tuple[Period, ...] = PERIODS
    store_type: str | None = None

    def __post_init__(self) -> None:
        errors = list(self._problems())
        if errors:
            raise ValueError("; ".join(errors))

    def _problems(self) -> Iterator[str]:
        mapped_users = [user for entry in self.stores for user in entry.users]
        if not re.fullmatch("[a-z0-9_]+", self.name):
            yield "name may hold only lower-case letters, digits and underscores"
        if not re.fullmatch("[A-Z]{3}", self.currency):
            yield "currency must be a code of three capital letters"
        if not 0 <= self.cutoff_hour <= 23:
            yield "cutoff_hour must be between 0 and 23"
        if self.model in LEDGER_MODELS and not (self.ledger and self.ledger.accounts):
            yield f"model {self.model} needs ledger.accounts"
        if self.model == "mapped_users" and (
            not mapped_users or self.tills.clock != "line"
        ):
            yield "model mapped_users needs stores, and dates lines by their own clock"
        if len(mapped_users) != len(set(mapped_users)):
            yield "a user may belong to only one of stores"
        if self.growth is None and (
            self.layout == "year_over_year" or self.model == "movements"
        ):
            yield "this layout or model compares with last year and needs growth"
        if self.layout == "ticket" and self.model in MODELS_WITHOUT_INVOICES:
            yield f"model {self.model} counts no invoices and needs the year_over_year layout"
        if self.rate.source == "fixed" and (self.rate.per_usd or 0) <= 0:
            yield "a fixed rate needs rate.per_usd above 0"
        if self.rate.source == "table" and self.ticket.from_unrounded_usd:
            yield "ticket.from_unrounded_usd needs a feed or fixed rate"
        if self.rate.source == "table" and self.currency != TABLE_RATE_CURRENCY:
            yield f"rate.source table converts only {TABLE_RATE_CURRENCY}, not {self.currency}"
        if self.currency != CURRENCIES.get(self.country, self.currency):
            yield f"currency must be {CURRENCIES[self.country]} for country {self.country}"
        if self.country != SINGLE_COUNTRY_MODELS.get(self.model, self.country):
            yield f"country must be {SINGLE_COUNTRY_MODELS[self.model]}: model {self.model} reads only its sales"
