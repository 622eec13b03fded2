"""Declared schemas of the source tables, and validation of stored data against them."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(18, 4)
RATE = DecimalType(18, 8)


class SchemaError(ValueError):
    """Raised when a source table is missing a declared column or stores it with a different type."""


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SCHEMAS = {
    "pos_order": _struct(
        id=ID,
        country=TEXT,
        name=TEXT,
        session_id=ID,
        state=TEXT,
        create_date=TIME,
        loaded_at=TIME,
    ),
    "pos_order_line": _struct(
        id=ID,
        country=TEXT,
        order_id=ID,
        product_id=ID,
        create_uid=ID,
        create_date=TIME,
        qty=QUANTITY,
        price_subtotal=MONEY,
        loaded_at=TIME,
    ),
    "pos_session": _struct(id=ID, country=TEXT, config_id=ID, config_name=TEXT),
    "product_product": _struct(
        id=ID, name=TEXT, product_tmpl_id=ID, categ_id=ID, categ_name=TEXT
    ),
    "res_users": _struct(
        id=ID,
        country=TEXT,
        name_large=TEXT,
        bussiness_units=TEXT,
        branches=ArrayType(TEXT),
    ),
    "sale_order_line": _struct(
        id=ID,
        order_id=ID,
        order_uid=ID,
        date_order=TIME,
        state=TEXT,
        currency_rate=RATE,
        product_id=ID,
        create_uid=ID,
        create_date=TIME,
        invoice_status=TEXT,
        x_studio_moneda=TEXT,
        qty_invoiced=QUANTITY,
        price_subtotal=MONEY,
        untaxed_amount_invoiced=MONEY,
        loaded_at=TIME,
    ),
    "ledger_document": _struct(
        doc_entry=ID,
        country=TEXT,
        obj_type=TEXT,
        doc_date=TIME,
        disc_prcnt=DecimalType(9, 6),
        disc_sum=MONEY,
        doc_lines=ArrayType(
            _struct(
                vis_order=IntegerType(),
                acct_code=TEXT,
                ocr_code=TEXT,
                quantity=QUANTITY,
                line_total=MONEY,
            )
        ),
        loaded_at=TIME,
    ),
    "journal_entry": _struct(
        trans_id=ID,
        country=TEXT,
        trans_type=TEXT,
        created_by=ID,
        create_uid=ID,
        ref_date=TIME,
        entry_lines=ArrayType(
            _struct(account=TEXT, profit_code=TEXT, debit=MONEY, credit=MONEY)
        ),
        loaded_at=TIME,
    ),
    "business_units": _struct(country=TEXT, col0=TEXT, col1=TEXT, col2=TEXT),
    "flat_invoice": _struct(
        number=TEXT,
        store_name=TEXT,
        store_departament=TEXT,
        document_date=DATE,
        total_quantity=QUANTITY,
        total_price=MONEY,
        gross_text=TEXT,
        discount_text=TEXT,
        loaded_at=TIME,
    ),
    "branch_movement": _struct(
        id=ID,
        c_localidad=TEXT,
        c_concepto=TEXT,
        f_fecha=DATE,
        cantidad=QUANTITY,
        total=MONEY,
        gross_text=TEXT,
        discount_text=TEXT,
        loaded_at=TIME,
    ),
    "fx_rate": _struct(
        rate_date=DATE, origin=TEXT, currency_id=ID, rate=RATE, payload=TEXT
    ),
}


class ForeignKey(NamedTuple):
    """A column that references a row of the ``target`` table."""

    table: str
    column: str
    target: str


LINE_ORDER_FK = ForeignKey("pos_order_line", "order_id", "pos_order")
LINE_PRODUCT_FK = ForeignKey("pos_order_line", "product_id", "product_product")
LINE_USER_FK = ForeignKey("pos_order_line", "create_uid", "res_users")
ORDER_SESSION_FK = ForeignKey("pos_order", "session_id", "pos_session")
SALE_PRODUCT_FK = ForeignKey("sale_order_line", "product_id", "product_product")
SALE_ORDER_USER_FK = ForeignKey("sale_order_line", "order_uid", "res_users")
SALE_LINE_USER_FK = ForeignKey("sale_order_line", "create_uid", "res_users")
ENTRY_DOCUMENT_FK = ForeignKey("journal_entry", "created_by", "ledger_document")
FOREIGN_KEYS = (
    *(LINE_ORDER_FK, LINE_PRODUCT_FK, LINE_USER_FK, ORDER_SESSION_FK),
    *(SALE_PRODUCT_FK, SALE_ORDER_USER_FK, SALE_LINE_USER_FK, ENTRY_DOCUMENT_FK),
)


def check_schema(table: str, stored_schema: StructType) -> None:
    """Raise ``SchemaError`` listing every declared column that is missing from ``stored_schema`` or has the wrong type.

    Column names are matched case-insensitively, and extra columns are allowed.
    """
    mismatches = list(_find_schema_mismatches(table, SCHEMAS[table], stored_schema))
    if mismatches:
        raise SchemaError("; ".join(mismatches))


def _find_schema_mismatches(
    path: str, expected: DataType, actual: DataType
) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        for field in expected:
            if field.name in actual_types:
                yield from _find_schema_mismatches(
                    f"{path}.{field.name}", field.dataType, actual_types[field.name]
                )
            else:
                yield f"{path}.{field.name} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_mismatches(
            path, expected.elementType, actual.elementType
        )
    elif expected != actual:
        yield f"{path} is {actual.simpleString()}, expected {expected.simpleString()}"
