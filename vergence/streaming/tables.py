"""Streaming table definitions, each a change stream applied to a keyed warehouse table.

Rows can arrive months late and out of order, and none may be dropped, so there is no watermark.
Every aggregate is a sum or a maximum, so results are independent of arrival order and batching.
Each stream has a single aggregation, which is combined map-side and keeps one state row per key,
regardless of how often the key occurs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.functions.dates import parse_timestamp
from vergence.model import codes, facts
from vergence.operators.totals import union_by_name
from vergence.storage.batched import (
    TOMBSTONE_COLUMN,
    BatchedTable,
    CounterTable,
    UpsertTable,
)
from vergence.storage.schema import conform_to_schema
from vergence.storage.warehouse import Warehouse

TRAILING_DAYS = 7

_DAILY_SALES_SCHEMA = """
    pos string, day date, lines bigint, revenue decimal(18,2), orders bigint, glasses bigint
"""


@dataclass(frozen=True)
class StreamingTable:
    """A stream of ``changes`` and the ``name``, ``kind`` and ``keys`` of its target table."""

    name: str
    kind: type[BatchedTable]
    keys: tuple[str, ...]
    changes: DataFrame

    def stored_in(self, warehouse: Warehouse) -> BatchedTable:
        """Return this stream's target table in ``warehouse``."""
        return self.kind(warehouse, self.name, self.keys)


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    Uses an aggregation because ``dropDuplicates`` has no map-side combine and would shuffle every
    copy of a row to one task. ``current_timestamp`` is fixed per micro-batch, even on replay, so a
    row is new exactly when its minimum and maximum ``seen_at`` are equal.
    """
    return (
        df.withColumn("seen_at", F.current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def booking_states(visits: DataFrame) -> StreamingTable:
    """Track each booking's latest state by ``updated_at``, preferring a terminal status on ties."""
    is_terminal = F.col("status_post").isin(codes.DONE, codes.CANCELED, codes.ABSENT)
    fields = ("status_post", "exam_datetime", "pos", "client_id")
    sort_key = F.struct(
        "updated_at", is_terminal.eqNullSafe(True).alias("settled"), *fields
    )
    states = (
        visits.where(facts.is_booked() & F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.max(sort_key).alias("state"))
        .select("event_id", *[f"state.{name}" for name in (*fields, "updated_at")])
    )
    return StreamingTable("booking_states", UpsertTable, ("event_id",), states)


def booking_velocity(visits: DataFrame) -> StreamingTable:
    """Count new bookings per salon code in the seven-day window ending on ``window_end``.

    A booking is re-emitted on every status change, so bookings are deduplicated before counting.
    """
    bookings = _deduplicate_stream(
        facts.registrations(visits).select("pos", "day", "event_id").dropna()
    )
    windows = F.explode(F.sequence("day", F.date_add("day", TRAILING_DAYS - 1))).alias(
        "window_end"
    )
    increments = bookings.select(
        "pos", windows, F.lit(1).cast("bigint").alias("registered")
    )
    return StreamingTable(
        "booking_velocity", CounterTable, ("pos", "window_end"), increments
    )


def daily_sales(order_lines: DataFrame) -> StreamingTable:
    """Aggregate lines, revenue, orders and glasses per sales team and order day.

    Streaming does not support distinct counts, so each order is counted on its first occurrence.
    """
    keys = ("pos", "day")
    lines = facts.sale_lines(order_lines).dropna(subset=keys)
    orders = _deduplicate_stream(lines.select(*keys, "order_number").dropna())
    increments = union_by_name(
        lines.withColumnRenamed(facts.PRICE, "revenue"),
        orders.withColumn("orders", F.lit(1)),
    )
    return StreamingTable(
        "daily_sales",
        CounterTable,
        keys,
        conform_to_schema(increments, _DAILY_SALES_SCHEMA),
    )


def rebooking_watch(visits: DataFrame) -> StreamingTable:
    """Track clients whose latest booking is cancelled, removing them when they rebook."""
    canceled_at = F.when(
        F.col("canceled") == 1, parse_timestamp("cancellation_datetime")
    )
    sort_key = F.struct(
        "registered_at", "event_id", "canceled", canceled_at.alias("canceled_at")
    )
    clients = (
        facts.client_bookings(visits)
        .dropna(subset=["event_id", "registered_at"])
        .groupBy("client_id")
        .agg(F.max(sort_key).alias("latest"))
        .select(
            "client_id",
            "latest.event_id",
            "latest.registered_at",
            "latest.canceled_at",
            (F.col("latest.canceled") == 0).alias(TOMBSTONE_COLUMN),
        )
    )
    return StreamingTable("rebooking_watch", UpsertTable, ("client_id",), clients)
