"""Test helpers for building small source datasets and comparing Spark results with DuckDB."""

import itertools
import json
import re
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from html import unescape
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

import tillbook
from tillbook.cli import JOBS
from tillbook.sources.schemas import SCHEMAS

SQL_FILES = {
    file.stem: file
    for file in sorted(Path(tillbook.__file__).parent.glob("*/sql/*.sql"))
    if file.stem in JOBS
}


def build_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a source table's schema. Dates and amounts may be strings; missing columns are null."""
    schema = to_arrow_schema(SCHEMAS[table])
    defaults = {"loaded_at": "2024-01-01"} if "loaded_at" in schema.names else {}
    return pa.Table.from_pylist(
        [_coerce(defaults | row, pa.struct(schema)) for row in rows], schema
    )


def _coerce(value, kind: pa.DataType):
    if value is None:
        return None
    if pa.types.is_struct(kind):
        return {
            name: _coerce(item, kind.field(name).type) for name, item in value.items()
        }
    if pa.types.is_list(kind):
        return [_coerce(item, kind.value_type) for item in value]
    if pa.types.is_decimal(kind):
        return Decimal(str(value))
    if pa.types.is_temporal(kind) and isinstance(value, str):
        return (date if pa.types.is_date(kind) else datetime).fromisoformat(value)
    return value


def write_sources(source_dir: Path, part: int = 0, **tables: list[dict]) -> str:
    """Write one Parquet file per given table, and an empty file for each other table that does not exist yet."""
    for table in SCHEMAS:
        path = source_dir / f"{table}.parquet"
        if table in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                build_arrow_table(table, tables.get(table, [])),
                path / f"part-{part}.parquet",
            )
    return str(source_dir)


class Tills:
    """Builds POS order lines along with the orders, sessions and products they reference."""

    def __init__(self, country: str):
        self.country = country
        self.lines = []
        self.orders = []
        self.sessions = {}
        self.products = {}
        self._ids = itertools.count(1)

    def sell(
        self,
        amount,
        qty=1,
        *,
        at="2025-03-15 12:00",
        store="A",
        user=1,
        category="Blusas",
        **order,
    ):
        """Add a single-line order; ``order`` may override its ``name``, ``state`` or ``create_date``."""
        key = next(self._ids)
        load_metadata = {"loaded_at": order.pop("loaded_at", "2024-01-01")}
        session_id = self.sessions.setdefault(store, len(self.sessions) + 1)
        product_id = self.products.setdefault(category, len(self.products) + 1)
        common_fields = {"id": key, "country": self.country, "create_date": at}
        self.orders.append(
            common_fields
            | {"name": f"R{key}", "session_id": session_id, "state": "invoiced"}
            | order
        )
        line = {
            "order_id": key,
            "product_id": product_id,
            "create_uid": user,
            "qty": qty,
            "price_subtotal": amount,
        }
        self.lines.append(common_fields | line | load_metadata)
        return self

    def tables(self) -> dict[str, list[dict]]:
        """Return the four POS tables as keyword arguments for ``write_sources``."""
        return {
            "pos_order_line": self.lines,
            "pos_order": self.orders,
            "pos_session": [
                {"id": key, "country": self.country, "config_name": name}
                for name, key in self.sessions.items()
            ],
            "product_product": [
                {"id": key, "categ_name": name} for name, key in self.products.items()
            ],
        }


def make_ledger_document(
    country, doc_id, lines, kind="13", day="2025-03-15", **header
) -> dict:
    """Build a ledger document from ``lines`` given as (account, cost centre, quantity, total) tuples."""
    fields = ("vis_order", "acct_code", "ocr_code", "quantity", "line_total")
    doc_lines = [
        dict(zip(fields, (position, *line))) for position, line in enumerate(lines)
    ]
    return {
        "country": country,
        "doc_entry": doc_id,
        "obj_type": kind,
        "doc_date": day,
        "doc_lines": doc_lines,
    } | header


def make_journal_entry(
    country, key, kind, lines, source=None, day="2025-03-15"
) -> dict:
    """Build a journal entry from ``lines`` given as (account, cost centre, debit, credit) tuples."""
    entry_lines = [
        dict(zip(("account", "profit_code", "debit", "credit"), line)) for line in lines
    ]
    header = {
        "country": country,
        "trans_id": key,
        "trans_type": kind,
        "created_by": source,
        "ref_date": day,
    }
    return header | {"entry_lines": entry_lines}


def make_rate_feed_row(day, payload: str | None) -> dict:
    """Build an ``fx_rate`` row holding a raw response from the exchange rate feed."""
    return {"rate_date": day, "origin": "feed", "currency_id": 2, "payload": payload}


def make_rate_table_row(day, rate) -> dict:
    """Build an ``fx_rate`` row sourced from the exchange rate table."""
    return {"rate_date": day, "origin": "table", "currency_id": 2, "rate": rate}


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(job: str, source_dir: str) -> pa.Table:
    """Run the job's reference SQL in DuckDB to get its expected output."""
    return run_sql(source_dir, SQL_FILES[job].read_text(encoding="utf-8"))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names and rows, ignoring row order. Floats are compared to nine significant digits."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows = _row_counts(actual)
    expected_rows = _row_counts(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=str)[:3]}\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=str)[:3]}"
    )


def _row_counts(table: pa.Table) -> Counter:
    def normalize(value):
        if isinstance(value, list):
            return tuple(map(normalize, value))
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return Counter(
        zip(*(map(normalize, column.to_pylist()) for column in table.columns))
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, nulls last. Decimals become floats to keep expected values short."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [
        tuple(
            float(value) if isinstance(value, Decimal) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def logged_events(spark: SparkSession, kind: str):
    """Yield a list that is populated on exit with the Spark listener events of type ``kind`` logged in the block."""
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    drain_listener_bus = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    events = []
    drain_listener_bus()
    start_offset = log_path.stat().st_size
    yield events
    drain_listener_bus()
    with log_path.open() as log_file:
        log_file.seek(start_offset)
        events += [
            json.loads(line)
            for line in log_file
            if line.startswith(f'{{"Event":"SparkListener{kind}"')
        ]


@contextmanager
def rows_read(spark: SparkSession):
    """Yield a list that is populated on exit with the number of rows each stage in the block read from files."""
    counts = []
    with logged_events(spark, "StageCompleted") as stages:
        yield counts
    metrics = (
        metric for stage in stages for metric in stage["Stage Info"]["Accumulables"]
    )
    counts += [
        metric["Value"]
        for metric in metrics
        if metric["Name"] == "internal.metrics.input.recordsRead"
    ]


def get_delivery_file(
    output: Path, run_date: str, cadence: str, country: str, subdir: str = "deliveries"
) -> str:
    """Return the contents of the single file in a delivery's partition."""
    (file,) = (
        output
        / subdir
        / f"run_date={run_date}"
        / f"cadence={cadence}"
        / f"country={country}"
    ).glob("part-*")
    return file.read_text(encoding="utf-8")


def list_data_files(directory: Path) -> set[Path]:
    """List the data files under a directory recursively. File names are unique, so any rewrite changes the result."""
    return {file.relative_to(directory) for file in directory.rglob("part-*")}


def parse_html_tables(html: str) -> dict[str, list[list[str]]]:
    """Parse each HTML table into rows of cell text, header row first, keyed by table title."""
    return {
        title: [
            [
                unescape(cell)
                for cell in re.findall(r"<t[dh]>(.*?)</t[dh]>", row, re.DOTALL)
            ]
            for row in re.findall(r"<tr.*?</tr>", table, re.DOTALL)
        ]
        for title, table in re.findall(
            r"<h2>([^<]*)</h2>\n(<table.*?</table>)", html, re.DOTALL
        )
    }
