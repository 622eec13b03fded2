"""Store sales totals restated for late data, keeping every version that a daily run would have reported."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.facts.pos import STORE_DAY_KEYS, normalize_pos_lines, get_session_stores
from tillbook.functions.columns import first_match
from tillbook.functions.dates import (
    business_date,
    first_run_after,
    load_month,
    month_of,
)
from tillbook.operators.controls import check_control_totals
from tillbook.operators.frames import MEASURES, union_by_name, sum_by, cast_to_schema
from tillbook.operators.key_ranges import key_range_filter
from tillbook.operators.skew import hot_keys, salted_join
from tillbook.sources.sinks import read_table, write_table
from tillbook.sources.staged import StagedTable
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint, resolve_output_folder
from tillbook.streaming.batches import for_each_batch
from tillbook.streaming.compacted import CompactedLog

_MEASURE_SCHEMA = "line_count bigint, sales decimal(18,2), units decimal(18,4)"
_LINE_SCHEMA = f"""line_id bigint, row_index bigint, country string, order_id bigint, line_ts timestamp_ntz,
    loaded_at timestamp_ntz, {_MEASURE_SCHEMA}"""
_ORDER_SCHEMA = "order_id bigint, doc string, store string, order_run date"
_VERSION_SCHEMA = f"""country string, store string, period string, start_date date, run_date date, {_MEASURE_SCHEMA},
    invoices bigint, waited_lines bigint, replaced_on date"""
_PERIOD_KEY_COLUMNS = ("country", "store", "month", "period", "start_date")
_FIGURE_COLUMNS = (*MEASURES, "waited_lines", "invoices")


def stream_sales_corrections(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the version history of each store's daily and monthly totals from the line and order streams.

    A line is counted from the first daily run that sees both it and its order, however late, and each run that adds
    lines creates a new version. Unmatched lines are buffered in ``waiting``; undated lines and lines whose order has
    no store go to ``set_aside``. A batch fails unless these and the counted lines reconcile with its input.
    """
    sources = Sources(spark, source_dir)
    versions = SalesVersions(
        sources, f"{resolve_output_folder(spark, output_dir)}/stream_sales_corrections"
    )
    lines_df = cast_to_schema(
        normalize_pos_lines(
            sources.stream("pos_order_line", files_per_batch), "_metadata.row_index"
        ),
        _LINE_SCHEMA,
    )
    orders_df = sources.stream("pos_order", files_per_batch).selectExpr(
        "id AS order_id", "name AS doc", "session_id", "loaded_at"
    )
    for_each_batch(
        lines_df.unionByName(orders_df, allowMissingColumns=True),
        versions.folder,
        versions.add,
    )
    return versions.table.read().drop("month")


class SalesVersions:
    """The version table and the state needed to update it: orders seen, counted documents and pending lines."""

    def __init__(self, sources: Sources, folder: str):
        self.sources = sources
        self.folder = folder
        self.table = StagedTable(
            sources.spark,
            f"{folder}/versions",
            f"{_VERSION_SCHEMA}, month date",
            "month",
        )
        document_schema = f"""country string, store string, business_date date, doc string, run_date date,
            {_MEASURE_SCHEMA}, waited_lines bigint"""
        self._documents = CompactedLog(
            sources.spark, f"{folder}/documents", document_schema, sorted_by="doc"
        )
        self._orders = CompactedLog(
            sources.spark, f"{folder}/orders", _ORDER_SCHEMA, sorted_by="order_id"
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of lines and orders.

        The version table is written last, so a replayed batch is either reprocessed from the start or skipped.
        """
        if not self.table.needs(f"batch-{batch_id}"):
            return
        lines_df = cast_to_schema(
            batch_df.where("line_count IS NOT NULL"), _LINE_SCHEMA
        )
        prior_pending_df = self.waiting()
        new_orders_df = self._log_orders(batch_df.where("line_count IS NULL"), batch_id)
        joined_df = _join_orders(
            lines_df, cast_to_schema(self._orders.read(), _ORDER_SCHEMA)
        )
        joined_df = checkpoint(
            joined_df.unionByName(_join_orders(prior_pending_df, new_orders_df))
            if batch_id
            else joined_df
        )

        pending_df = write_table(
            cast_to_schema(joined_df.where("outcome = 'waiting'"), _LINE_SCHEMA),
            self._waiting_after(batch_id),
        )
        rejected_df = cast_to_schema(
            joined_df.where("outcome IN ('undated', 'no_store')"),
            f"{_LINE_SCHEMA}, outcome string",
        )
        stored_rejected_df = write_table(
            rejected_df, f"{self.folder}/set_aside/batch={batch_id}"
        )
        self._documents.append(
            _documents(joined_df.where("outcome = 'counted'")).withColumn(
                "batch", F.lit(batch_id)
            ),
            batch_id,
        )
        documents_df, months = self._documents.of(batch_id)
        check_control_totals(
            "stream_sales_corrections",
            union_by_name(df.select(*MEASURES) for df in (lines_df, prior_pending_df)),
            union_by_name(
                df.select(*MEASURES)
                for df in (documents_df, pending_df, stored_rejected_df)
            ),
        )

        new_increments_df = _explode_periods(documents_df).withColumn(
            "invoices", F.lit(0)
        )
        invoice_deltas_df = _compute_invoice_deltas(
            new_increments_df,
            _explode_periods(
                self._documents.earlier_like(documents_df, batch_id, months)
            ),
        )
        increments_df = _compute_increments(self.table.read(months)).unionByName(
            new_increments_df, allowMissingColumns=True
        )
        self.table.replace(
            f"batch-{batch_id}",
            _accumulate_increments(
                increments_df.unionByName(invoice_deltas_df, allowMissingColumns=True)
            ),
        )

    def waiting(self) -> DataFrame:
        """Return the dated lines whose order had not arrived as of the last committed batch."""
        return read_table(
            self.sources.spark,
            self._waiting_after(len(self.table.changes()) - 1),
            _LINE_SCHEMA,
        )

    def _waiting_after(self, batch_id: int) -> str:
        # Alternate between two folders so that a batch never overwrites the lines needed to replay it.
        return f"{self.folder}/waiting/turn={batch_id % 2}"

    def _log_orders(self, orders_df: DataFrame, batch_id: int) -> DataFrame:
        hot_session_ids = hot_keys(orders_df, "session_id")["session_id"]
        orders_df = salted_join(
            orders_df,
            get_session_stores(self.sources),
            ["session_id"],
            hot_session_ids,
            "order_id",
            "left",
        )
        load_columns = {
            "order_run": first_run_after("loaded_at"),
            "month": load_month(),
            "batch": F.lit(batch_id),
        }
        self._orders.append(orders_df.withColumns(load_columns), batch_id)
        return cast_to_schema(self._orders.of(batch_id)[0], _ORDER_SCHEMA)


def _join_orders(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    orders_df = orders_df.where(
        key_range_filter("order_id", lines_df.select("order_id"))
    )
    joined_df = salted_join(
        lines_df,
        orders_df,
        ["order_id"],
        hot_keys(lines_df, "order_id")["order_id"],
        "row_index",
        "left",
    )
    outcome_rules = {
        "undated": F.isnull("line_ts"),
        "waiting": F.isnull("order_run"),
        "no_store": F.isnull("store"),
    }
    return joined_df.withColumn("outcome", first_match(outcome_rules, "counted"))


def _documents(lines_df: DataFrame) -> DataFrame:
    line_run_date = first_run_after("loaded_at")
    dated_lines_df = lines_df.withColumns(
        {
            "business_date": business_date("line_ts"),
            "run_date": F.greatest(line_run_date, "order_run"),
            "waited_lines": (line_run_date < F.col("order_run")).cast("int"),
        }
    )
    documents_df = sum_by(
        dated_lines_df,
        [*STORE_DAY_KEYS, "doc", "run_date"],
        [*MEASURES, "waited_lines"],
    )
    return documents_df.withColumn("month", month_of("business_date"))


def _explode_periods(documents_df: DataFrame) -> DataFrame:
    return documents_df.selectExpr(
        "*", "stack(2, 'day', business_date, 'month', month) AS (period, start_date)"
    )


def _compute_invoice_deltas(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return invoice count deltas: +1 on an invoice's earliest run date, and -1 on the date it supersedes, if any."""

    def select_document_runs(df: DataFrame) -> DataFrame:
        return df.where("doc IS NOT NULL").select(
            F.struct(*_PERIOD_KEY_COLUMNS, "doc").alias("document"), "run_date"
        )

    first_runs_df = (
        select_document_runs(batch_df)
        .groupBy("document")
        .agg(F.min("run_date").alias("now"))
    )
    prior_runs_df = (
        select_document_runs(history_df)
        .join(first_runs_df, "document", "left_semi")
        .groupBy("document")
        .agg(F.min("run_date").alias("was"))
    )
    changed_df = first_runs_df.join(prior_runs_df, "document", "left").where(
        "was IS NULL OR now < was"
    )
    return changed_df.selectExpr(
        "document.*", "stack(2, now, 1, was, -1) AS (run_date, invoices)"
    ).dropna(subset="run_date")


def _compute_increments(versions_df: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_PERIOD_KEY_COLUMNS).orderBy("run_date")
    return versions_df.withColumns(
        {
            name: F.col(name) - F.zeroifnull(F.lag(name).over(window))
            for name in _FIGURE_COLUMNS
        }
    )


def _accumulate_increments(increments_df: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_PERIOD_KEY_COLUMNS).orderBy("run_date")
    running_totals = {name: F.sum(name).over(window) for name in _FIGURE_COLUMNS}
    per_run_df = sum_by(
        increments_df, [*_PERIOD_KEY_COLUMNS, "run_date"], _FIGURE_COLUMNS
    )
    return per_run_df.withColumns(
        running_totals | {"replaced_on": F.lead("run_date").over(window)}
    )
