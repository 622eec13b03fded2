"""Edge-case source tables for the tests. All values, including the malformed strings, are synthetic.

Only primary keys are always valid. Any other field may be null, foreign keys may be orphaned or point to a row from
another country, timestamps fall on cutoff boundaries, and amounts are chosen to produce rounding ties.
"""

import json
import random
from datetime import date, datetime, timedelta

from tillbook.rules import LEDGERS

POS_COUNTRIES = ["BO", "GT", "HN", "MX", "SV"]
NAMES = [
    "Plaza Sol",
    "PLAZA SOL",
    " Plaza  Sól ",
    "SAN-PEDRO sula",
    "2DO piso",
    "Ñandú",
    "",
    "Total",
    "CANAL MODERNO",
    "Canal Moderno Sur",
    "canal moderno",
    'A & B, "C" <d>',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash",
    "#1 100%s",
    "ｚ wide",
    "🛍 bag",
    "null",
    '""',
]
CATEGORIES = [
    "Blusas",
    "Faldas",
    "Cupones",
    "cupones",
    "BOLSA",
    "BOLSAS DE PLAYA",
    "PROMOCION",
    "PROMOCION ",
    "PROMOCIONES",
    "CUPON WEB",
    "TARJETAS DE REGALO",
    "Lealtad / CR-Puntos",
    "",
]
CENTRES = ["01", "1", "02", "A", "B", "C", "D", "BOD001", "Vta_May", "", " A"]
AMOUNTS = [
    "0",
    "0.01",
    "0.05",
    "0.50",
    "1.25",
    "2.50",
    "-2.50",
    "-0.05",
    "10.05",
    "99.99",
    "-150",
    "1234567.89",
]
QUANTITIES = [
    "0",
    "1",
    "1",
    "2",
    "-1",
    "0.5",
    "-0.5",
    "0.005",
    "0.0049",
    "1.2345",
    "-0.0004",
    "1500",
]
FORMATTED_NUMBERS = [
    "1,234.50",
    "1.234,50",
    " 12.5% ",
    "12,5%",
    "12 %",
    "5%%",
    "-0.005",
    "-0,005",
    "1e3",
    "+4",
    ".5",
    "5.",
    "",
    "  ",
    "n/d",
    "7\n",
    "\t7",
    "٣",
    "999999999999999.995",
    "1234567890123456",
    "1,2,3",
    "0.0049999999999999999999999",
]
DAYS = [
    "2024-01-01",
    "2024-02-01",
    "2024-02-28",
    "2024-02-29",
    "2024-03-01",
    "2024-03-15",
    "2024-03-15",
    "2024-03-16",
    "2024-12-31",
    "2025-01-01",
    "2025-02-01",
    "2025-02-27",
    "2025-02-28",
    "2025-03-01",
    "2025-03-14",
    "2025-03-15",
    "2025-03-15",
    "2025-03-16",
    "2025-03-31",
    "2025-04-01",
    "2025-05-20",
    "2025-06-30",
    "2025-07-02",
    "2023-02-28",
]
TIMES = [
    "00:00",
    "04:59:59",
    "04:59:59.999999",
    "05:00",
    "12:00",
    "13:00",
    "18:30",
    "23:59:59.5",
]
LOAD_DELAYS = [
    timedelta(hours=hours) for hours in (0, 0, 1, 8, 24, 25, 32, 24 * 100)
] + [timedelta(hours=hours, microseconds=1) for hours in (8, 24, 25, 32)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all twelve source tables in the format expected by ``write_sources``."""
    rng = _RandomSampler(seed)
    return (
        _generate_pos_tables(rng)
        | _generate_ledger_tables(rng)
        | _generate_flat_tables(rng)
        | {"fx_rate": _rates(rng)}
    )


class _RandomSampler(random.Random):
    def maybe(self, options):
        return None if self.random() < 0.08 else self.choice(options)

    def moment(self) -> datetime:
        return datetime.fromisoformat(f"{self.choice(DAYS)} {self.choice(TIMES)}")

    def dated(self, column: str, event_time: datetime | None = None) -> dict:
        event_time = event_time or self.moment()
        return {
            column: self.maybe([event_time]),
            "loaded_at": event_time + self.choice(LOAD_DELAYS),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows[:40], k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def _generate_pos_tables(rng: _RandomSampler) -> dict[str, list[dict]]:
    order_times = {key: rng.moment() for key in range(1, 901)}
    product_ids = range(1, 125)
    user_ids = range(1, 28)

    def make_order_line(key: int) -> dict:
        # Skew the data: the first four orders are very large and overlap.
        order_id = (
            rng.choice([1, 2, 3, 4]) if key % 5 == 0 else rng.maybe(range(1, 920))
        )
        return {
            "id": key,
            "country": rng.choice(POS_COUNTRIES),
            "order_id": order_id,
            "product_id": rng.maybe(product_ids),
            "create_uid": rng.maybe(user_ids),
            "qty": rng.maybe(QUANTITIES),
            "price_subtotal": rng.maybe(AMOUNTS),
        } | rng.dated(
            "create_date", order_times.get(order_id) if rng.random() < 0.7 else None
        )

    return {
        "pos_order_line": rng.with_repeats(
            [make_order_line(key) for key in range(1, 5001)]
        ),
        "pos_order": [
            {
                "id": key,
                "country": rng.choice(POS_COUNTRIES),
                "name": rng.maybe(["/", "", f"R{key % 15}", f"R{key}"]),
                "session_id": rng.maybe(range(1, 33)),
                "state": rng.maybe(
                    ["invoiced", "invoiced", "invoiced", "paid", "Invoiced"]
                ),
            }
            | rng.dated("create_date", order_time)
            for key, order_time in order_times.items()
        ],
        "pos_session": [
            {
                "id": key,
                "country": rng.choice(POS_COUNTRIES),
                "config_id": -key,
                "config_name": name,
            }
            for key, name in enumerate([*NAMES, *NAMES[:8], None, None], 1)
        ],
        "product_product": [
            {"id": key, "name": rng.maybe(NAMES), "categ_name": rng.maybe(CATEGORIES)}
            for key in product_ids[:-4]
        ],
        "res_users": [
            {
                "id": key,
                "country": rng.choice(["GT", "HN"]),
                "name_large": rng.maybe(NAMES),
                "bussiness_units": rng.maybe(NAMES),
                "branches": rng.maybe(
                    [[], ["CANAL MODERNO"], [rng.choice(NAMES)] * 2]
                    + [[rng.maybe(NAMES) for _ in range(size)] for size in (1, 2, 2, 3)]
                ),
            }
            for key in user_ids[:-3]
        ],
        "sale_order_line": [
            {
                "id": key,
                "order_id": key // 3,
                "order_uid": rng.maybe(user_ids),
                "date_order": rng.maybe([rng.moment()]),
                "state": rng.maybe(["sale", "done", "draft"]),
                "currency_rate": rng.maybe(["0", "0.128", "0.12987013", "1", "-0.5"]),
                "product_id": rng.maybe(product_ids),
                "create_uid": rng.maybe(user_ids),
                "invoice_status": rng.maybe(["invoiced", "invoiced", "no"]),
                "x_studio_moneda": rng.maybe(["GTQ", "USD", "usd"]),
                "qty_invoiced": rng.maybe(QUANTITIES),
                "price_subtotal": rng.maybe(AMOUNTS),
                "untaxed_amount_invoiced": rng.maybe(AMOUNTS),
            }
            | rng.dated("create_date")
            for key in range(1, 801)
        ],
    }


def _generate_ledger_tables(rng: _RandomSampler) -> dict[str, list[dict]]:
    accounts = [*LEDGERS["CR"].accounts[:2], *LEDGERS["PA"].accounts[:2], "23"]

    def generate_lines(make_line) -> list[dict | None]:
        return [rng.maybe([make_line()]) for _ in range(rng.randrange(7))]

    def make_document_line() -> dict:
        return {
            "vis_order": rng.maybe([-1, 0, 1, 2, 6]),
            "acct_code": rng.maybe(accounts),
            "ocr_code": rng.maybe(CENTRES),
            "quantity": rng.maybe(QUANTITIES),
            "line_total": rng.maybe(AMOUNTS),
        }

    def make_entry_line() -> dict:
        amounts = {
            side: rng.maybe(["0", "0", *AMOUNTS[:6]]) for side in ("debit", "credit")
        }
        return {
            "account": rng.maybe(accounts),
            "profit_code": rng.maybe(CENTRES),
        } | amounts

    return {
        "ledger_document": [
            {
                "doc_entry": doc_entry,
                "country": country,
                "obj_type": obj_type,
                "disc_prcnt": rng.maybe(["0", "10", "50", "100", "33.333333", "-5"]),
                "disc_sum": rng.maybe(["0", "0.01", "10", "-3.33"]),
                "doc_lines": generate_lines(make_document_line),
            }
            | rng.dated("doc_date")
            for country, count in (("CR", 120), ("PA", 120), ("GT", 5))
            for obj_type in ("13", "14", "15")
            for doc_entry in range(1, count)
        ],
        "journal_entry": [
            {
                "trans_id": key,
                "country": rng.choice(["CR", "PA", "PA", "GT"]),
                "trans_type": rng.choice(["13", "13", "14", "15", "24", "30", "move"]),
                "created_by": rng.maybe(range(1, 130)),
                "create_uid": rng.maybe(range(1, 28)),
                "entry_lines": generate_lines(make_entry_line),
            }
            | rng.dated("ref_date")
            for key in range(1, 2001)
        ],
        "business_units": [
            {
                "country": country,
                "col0": rng.maybe(CENTRES),
                "col1": rng.maybe(NAMES),
                "col2": rng.maybe(CENTRES),
            }
            for country in ("CR", "PA", "VE", "GT")
            for _ in range(16)
        ],
    }


def _generate_flat_tables(rng: _RandomSampler) -> dict[str, list[dict]]:
    def make_common_fields() -> dict:
        return {
            "gross_text": rng.maybe(FORMATTED_NUMBERS),
            "discount_text": rng.maybe(FORMATTED_NUMBERS),
            "loaded_at": rng.moment(),
        }

    def make_invoice_number() -> str | None:
        counter = rng.randrange(150)
        edge_cases = [
            "F1",
            "F1-",
            "F1-2-3",
            "F 1-4",
            "F1-900\n",
            "F1-" + "9" * 18,
            "F1-" + "9" * 19,
        ]
        return rng.maybe(
            [
                f"F1-{counter}",
                f"F1-{counter:08}",
                f"f1-{counter}",
                rng.choice(edge_cases),
            ]
        )

    invoices = [
        {
            "number": make_invoice_number(),
            "store_name": rng.maybe(["T1", "T2", "t1 ", ""]),
            "store_departament": rng.maybe(NAMES),
            "document_date": rng.maybe(DAYS),
            "total_quantity": rng.maybe(QUANTITIES),
            "total_price": rng.maybe(AMOUNTS),
        }
        | make_common_fields()
        for _ in range(900)
    ]
    movements = [
        {
            "id": rng.maybe(range(-2, 60)),
            "c_localidad": rng.maybe(CENTRES),
            "c_concepto": rng.maybe(["VEN", "VEN", "VEN", "ven", "DEV"]),
            "f_fecha": rng.maybe(DAYS),
            "cantidad": rng.maybe(QUANTITIES),
            "total": rng.maybe(AMOUNTS),
        }
        | make_common_fields()
        for _ in range(900)
    ]
    return {
        "flat_invoice": rng.with_repeats(invoices),
        "branch_movement": rng.with_repeats(movements),
    }


def _rates(rng: _RandomSampler) -> list[dict]:
    valid_rates = {
        "BOB": 6.9,
        "CRC": 500,
        "GTQ": 7.75,
        "HNL": 25.027356,
        "MXN": 20,
        "PEN": 3.75,
        "VES": 40.5,
    }
    valid_json = json.dumps({"rates": valid_rates}, indent=1)
    malformed_payloads = [
        None,
        "",
        valid_json[:-1],
        valid_json + " x",
        valid_json + "]",
        f"{valid_json}, {valid_json}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        '{"rates": [1]}',
        '{"rates": null}',
        '{"rates": {}}',
        '{"Rates": {"MXN": 20}}',
        '{"rates": "{}"}',
        "null",
        '{"rates": {"MXN": "20", "mxn": 20, "CRC": 0, "HNL": -1, "PEN": true, "VES": 4.05e1, "BOB": [7], "GTQ": null}}',
    ]
    rows = []
    for offset in range(520):
        day = date(2024, 1, 20) + timedelta(days=offset)
        is_report_date = day in (date(2025, 3, 1), date(2025, 3, 16))
        usd_row = {"rate_date": day, "currency_id": 2}
        if is_report_date or rng.random() < 0.8:
            payload = (
                valid_json
                if is_report_date
                else rng.choice([valid_json, rng.choice(malformed_payloads)])
            )
            rows.append(usd_row | {"origin": "feed", "payload": payload})
        if is_report_date or rng.random() < 0.2:
            rows.append(
                usd_row
                | {
                    "origin": "table",
                    "rate": "0.12985" if is_report_date else rng.choice(["0.13", None]),
                }
            )
        if rng.random() < 0.1:
            non_usd_fields = {
                "currency_id": 1,
                "origin": rng.choice(["feed", "table"]),
                "rate": "9",
                "payload": valid_json,
            }
            rows.append(usd_row | non_usd_fields)
    return rows
