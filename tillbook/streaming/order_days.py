"""Receipt lines pre-aggregated by order and business day, so daily reports do not have to rescan them."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import is_in_dates, is_loaded_on_time, month_of
from tillbook.operators.frames import sum_by
from tillbook.sources.frontier import LoadWatermark
from tillbook.sources.state import StateFile
from tillbook.streaming.compacted import CompactedLog

ORDER_DAY_SCHEMA = """country string, order_id bigint, business_date date, line_count bigint, sales decimal(18,2),
    units decimal(18,4)"""


class OrderDayAggregates:
    """Order-day totals, split by whether their lines were ``on_time`` for the daily run, plus the load watermark.

    Stores are joined to orders only when a day is read, so an order may arrive after its lines.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._sums = CompactedLog(
            spark, folder, f"{ORDER_DAY_SCHEMA}, on_time boolean", "business_date"
        )
        self._seen = StateFile(spark, f"{folder}/_seen")

    def add(
        self,
        batch_df: DataFrame,
        condition: str,
        batch_id: int,
        as_of: datetime | None = None,
    ) -> None:
        """Aggregate the batch's lines that match ``condition``, and update the load watermark from all its lines.

        Replaying the latest batch is idempotent.
        """
        lines = batch_df.where(condition).withColumn("on_time", is_loaded_on_time())
        order_totals = sum_by(
            lines, ["country", "order_id", "business_date", "on_time"]
        )
        self._sums.append(
            order_totals.withColumns(
                {"month": month_of("business_date"), "batch": F.lit(batch_id)}
            ),
            batch_id,
        )
        days = {
            day
            for (day,) in self._sums.of(batch_id)[0]
            .select("business_date")
            .distinct()
            .collect()
        }
        watermark = (self.frontier() | LoadWatermark.of(batch_df, "line_id")).trimmed(
            as_of
        )
        self._seen.save(
            {"days": sorted(self.days() | days), "witnesses": watermark.witnesses}
        )

    def clear(self) -> None:
        """Delete all aggregates and reset the saved state."""
        self._seen.save({})
        self._sums.clear()

    def days(self) -> set[date]:
        """Return the business dates that have aggregates."""
        return set(map(date.fromisoformat, self._seen.load().get("days", [])))

    def frontier(self) -> LoadWatermark:
        """Return the load watermark of the receipt lines."""
        return LoadWatermark(self._seen.load().get("witnesses", []))

    def read(self, days: Collection[date]) -> DataFrame:
        """Return the aggregates for ``days``. An order has a row for each batch that contained any of its lines."""
        return self._sums.read({day.replace(day=1) for day in days}).where(
            is_in_dates("business_date", days)
        )
