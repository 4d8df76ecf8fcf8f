"""Incrementally update the monthly sales mart from batches of order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.functions.numbers import from_cents
from vergence.model import facts
from vergence.model.periods import REPORTING_PERIOD
from vergence.storage.batched import UpsertTable
from vergence.storage.warehouse import Warehouse

_KEYS = ("sale_team", "month")
_LEDGER_SCHEMA = """
    sale_team string, order_number string, delivery bigint, lines bigint, cents bigint,
    glasses bigint, glasses_cents bigint, month date
"""


class IncrementalSales:
    """Incremental aggregate of order lines, orders and revenue per sales team and month.

    Distinct order counts are not additive across batches, because a late-arriving line may belong
    to an order that was already counted. Each batch's per-order totals are therefore stored in a
    ledger, clustered by month so that Parquet statistics allow data skipping. A merge reads only
    the affected months and upserts only the changed rows.
    """

    def __init__(
        self, warehouse: Warehouse, name: str = "sales_monthly_incremental"
    ) -> None:
        self._mart = UpsertTable(warehouse, name, _KEYS)
        self._ledger = warehouse.versions(f"{name}/ledger")

    def merge(self, order_lines: DataFrame, batch_id: int) -> None:
        """Merge a batch of order lines. Idempotent, so it is safe to repeat or restart."""
        if not self._mart.awaits(batch_id):
            return
        self._record(order_lines, batch_id)
        months = (
            self._ledger.read([batch_id], _LEDGER_SCHEMA).select("month").distinct()
        )
        affected_months = [row.month for row in months.collect()]
        updates = (
            self._ledger.read([*self._mart.applied(), batch_id], _LEDGER_SCHEMA)
            .where(F.col("month").isin(affected_months))
            .groupBy(*_KEYS)
            .agg(
                F.sum("lines").alias("order_lines"),
                F.count_distinct("order_number").alias("unique_orders"),
                from_cents(F.sum("cents")).alias("revenue_gross"),
                F.sum("glasses").alias("glasses_lines"),
                from_cents(F.sum("glasses_cents")).alias("glasses_revenue"),
                F.max("delivery").alias("delivery"),
            )
            .where(F.col("delivery") == batch_id)
        )
        self._mart.apply(updates, batch_id)

    def read(self) -> DataFrame:
        """Return the current mart; ``refreshed`` flags the rows changed by the latest batch."""
        mart = self._mart.read()
        is_latest = F.col("delivery") == self._mart.applied()[-1]
        return mart.withColumn("refreshed", is_latest).drop("delivery")

    def _record(self, order_lines: DataFrame, batch_id: int) -> None:
        order_totals = (
            facts.sale_lines(facts.domestic_lines(order_lines), REPORTING_PERIOD)
            .groupBy(*_KEYS, "order_number")
            .agg(
                F.lit(batch_id).cast("bigint").alias("delivery"),
                *[
                    F.sum(m).alias(m)
                    for m in ("lines", "cents", *facts.BASKET_MEASURES)
                ],
            )
        )
        clustered = order_totals.hint("rebalance", "month").sortWithinPartitions(
            "month"
        )
        self._ledger.publish(clustered.write.format("parquet"), batch_id)
