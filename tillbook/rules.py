"""The retail chain's business rules: codes, category lists and cutoff hours shared by all jobs."""

from dataclasses import dataclass
from decimal import Decimal
from typing import Literal

# A POS business day runs from this hour up to the same hour on the next day.
CUTOFF_HOUR = 5
# Reports run at this hour; rows loaded later are excluded from that day's report.
RUN_HOUR = 13

# The currency in which each country records its amounts.
CURRENCIES = {
    "BO": "BOB",
    "CR": "CRC",
    "GT": "GTQ",
    "HN": "HNL",
    "MX": "MXN",
    "PA": "USD",
    "PE": "PEN",
    "SV": "USD",
    "VE": "VES",
}
# Local currency units per USD for countries that use a fixed rate instead of a rate source.
FIXED_RATES = {"BO": Decimal("11.30"), "PA": Decimal(1), "SV": Decimal(1)}
# The only currency that the accounting system's rate table converts.
TABLE_RATE_CURRENCY = "GTQ"
# The USD id in the rate table, and the account whose postings determine a user-specific rate.
USD_CURRENCY_ID = 2
RATE_ACCOUNT = "23"

# Countries that date a receipt line by the order timestamp instead of the line timestamp.
ORDER_CLOCK_COUNTRIES = ("GT", "HN")
# Countries that include receipts in any state; the others include only invoiced receipts.
ANY_STATE_COUNTRIES = ("MX", "SV")

# Status codes of a completed sale in POS orders, sales orders and the transaction log.
INVOICED = "invoiced"
CONFIRMED_STATES = ("sale", "done")
SALE_CONCEPT = "VEN"

# Type codes shared by ledger documents and journal entries.
INVOICE = "13"
CREDIT_NOTE = "14"
MANUAL_JOURNAL = "30"

# The label of the non-store channel in reports, and the text that marks a user as part of it.
CHANNEL = "CANAL MODERNO"
CHANNEL_MARKER = "Canal Moderno"

# Multiplier applied to the transaction log's ticket value.
TICKET_UPLIFT = Decimal("1.12")


@dataclass(frozen=True)
class CategoryList:
    """Categories included in revenue but excluded from unit counts. Matching is case-sensitive and untrimmed."""

    exact: tuple[str, ...] = ()
    contains: tuple[str, ...] = ()


# Each country's categories for coupons, promotions, gift cards, bags and services.
NON_MERCHANDISE = {
    "gt_pos": CategoryList(
        exact=(
            "Cupones",
            "PROMOCION",
            "CERTIFICADOS CLUB BI",
            "TARJETAS DE REGALO",
            "TARJETAS MERCADERO",
        ),
    ),
    "gt_orders": CategoryList(
        contains=(
            "CR-Puntos",
            "Cupones",
            "PROMOCION",
            "SERVICIOS / CERTIFICADOS CLUB BI",
            "Servicios gastos de operación",
            "TARJETAS DE REGALO",
            "TARJETAS MERCADERO",
        ),
    ),
    "hn": CategoryList(
        exact=("BOLSA",),
        contains=("B-REGALO / SUMINISTROS", "CUPON", "GIFTCARDS", "PROMOCIONES"),
    ),
    "mx": CategoryList(
        exact=(
            "Cupones",
            "PROMOCIONES",
            "SERVICIOS / CERTIFICADOS CLUB BI",
            "TARJETAS DE REGALO",
        ),
    ),
}
# The category list that applies to each country's POS sales.
TILL_NON_MERCHANDISE = {
    "GT": NON_MERCHANDISE["gt_pos"],
    "HN": NON_MERCHANDISE["hn"],
    "MX": NON_MERCHANDISE["mx"],
}

# The positional column that holds the code in each country's store lookup.
LOOKUP_CODE_COLUMNS = {"CR": "col0", "PA": "col2", "VE": "col0"}


@dataclass(frozen=True)
class LedgerRules:
    """Rules for deriving store revenue from one country's ledger."""

    accounts: tuple[str, ...]
    channel_centres: tuple[str, ...] = ()
    code_column: Literal["col0", "col2"] = "col0"
    empty_name_is_missing: bool = False


# Revenue accounts, and the profit centres that belong to the non-store channel.
LEDGERS = {
    "CR": LedgerRules(
        accounts=(
            "41209501",
            "41209504",
            "41209505",
            "41359501",
            "41750201",
            "41750301",
        ),
        channel_centres=("BOD001", "ECOM102", "EXP102", "Vta_May"),
        code_column=LOOKUP_CODE_COLUMNS["CR"],
        empty_name_is_missing=True,
    ),
    "PA": LedgerRules(
        accounts=("401001", "401009", "401010", "401011"),
        channel_centres=("01", "02"),
        code_column=LOOKUP_CODE_COLUMNS["PA"],
    ),
}
