"""Streaming jobs that update tables incrementally.

Each job processes the data that has arrived since its last run and then stops. Its checkpoint and tables are
stored under the output folder, so it can be stopped at any point and restarted without losing or duplicating
rows.
"""

from tillbook.streaming.closing import incremental_daily_sales
from tillbook.streaming.corrections import stream_sales_corrections
from tillbook.streaming.dated_tables import dated_source_load
from tillbook.streaming.landing import ingest_movement_files, stream_line_dedup
from tillbook.streaming.ledger import stream_ledger_revenue
from tillbook.streaming.matching import stream_order_line_match
from tillbook.streaming.summaries import (
    late_rows_merge,
    stream_daily_store_sales,
    stream_month_to_date,
)

__all__ = [
    "dated_source_load",
    "incremental_daily_sales",
    "ingest_movement_files",
    "late_rows_merge",
    "stream_daily_store_sales",
    "stream_ledger_revenue",
    "stream_line_dedup",
    "stream_month_to_date",
    "stream_order_line_match",
    "stream_sales_corrections",
]
