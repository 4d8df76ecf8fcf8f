"""Reconcile the orders export with the warehouse's order lines by order number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.functions.numbers import money, total
from vergence.functions.text import empty_to_null
from vergence.model import codes, facts
from vergence.model.periods import Period
from vergence.operators.totals import sum_by_key, union_by_name
from vergence.session import checkpointed
from vergence.sources.orders_export import filter_domestic_orders, parse_order_revenue
from vergence.storage.warehouse import Warehouse

DISAGREEMENTS_TABLE = "order_disagreements"
SUMMARY_TABLE = "order_audit_summary"
EQUAL, UNNUMBERED = "equal", "no_order_number"

_COUNTS = ("export_rows", "warehouse_lines")
_REVENUES = ("export_revenue", "warehouse_revenue")


def compare_orders(
    phone_orders: DataFrame, order_lines: DataFrame, period: Period
) -> DataFrame:
    """Compare row counts and revenue per domestic order, adding ``difference`` and ``status``.

    ``period`` is the export's date range. Rows without an order number are summed under a null key.
    """
    order_number = empty_to_null("order_number").alias("order_number")
    export_df = filter_domestic_orders(phone_orders).select(
        order_number,
        F.lit(1).alias("export_rows"),
        parse_order_revenue().alias("export_revenue"),
    )
    warehouse_df = facts.sale_lines(facts.domestic_lines(order_lines), period).select(
        order_number,
        F.lit(1).alias("warehouse_lines"),
        F.col(facts.PRICE).alias("warehouse_revenue"),
    )
    status = (
        F.when(F.col("order_number").isNull(), UNNUMBERED)
        .when(F.col("warehouse_lines") == 0, "export_only")
        .when(F.col("export_rows") == 0, "warehouse_only")
        .when(F.col("difference").isNull(), "no_amount")
        .when(F.col("difference") == 0, EQUAL)
        .otherwise("different")
    )
    return (
        union_by_name(export_df, warehouse_df)
        .groupBy("order_number")
        .agg(
            *[total(c).alias(c) for c in _COUNTS],
            *[money(F.sum(c)).alias(c) for c in _REVENUES]
        )
        .withColumn(
            "difference", money(F.col("export_revenue") - F.col("warehouse_revenue"))
        )
        .withColumn("status", status)
    )


def summarise_by_status(comparison: DataFrame) -> DataFrame:
    """Sum orders, rows and revenue by status. ``TOTAL`` excludes rows without an order number."""
    has_order_number = F.col("order_number").isNotNull()
    statuses = F.array_compact(F.array("status", F.when(has_order_number, codes.TOTAL)))
    status_rows = comparison.withColumn("orders", facts.indicator(has_order_number))
    status_rows = status_rows.withColumn("status", F.explode(statuses))
    totals = sum_by_key(
        status_rows, by=["status"], measures=["orders", *_COUNTS, *_REVENUES]
    )
    return totals.withColumns({name: money(name) for name in _REVENUES})


def audit_orders(
    phone_orders: DataFrame,
    order_lines: DataFrame,
    period: Period,
    warehouse: Warehouse,
) -> DataFrame:
    """Write the mismatched orders and a summary, and return the comparison for all orders."""
    comparison = checkpointed(compare_orders(phone_orders, order_lines, period))
    orders = comparison.dropna(subset="order_number")
    warehouse.replace(DISAGREEMENTS_TABLE, orders.where(F.col("status") != EQUAL))
    warehouse.replace(SUMMARY_TABLE, summarise_by_status(comparison))
    return orders
