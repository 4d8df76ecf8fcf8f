"""Jobs that refresh streaming tables from new files in an ``inbox`` directory.

Rerunning a job with the same ``target`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from vergence.model.network import filter_to_salons
from vergence.sources.tables import open_tables
from vergence.storage.warehouse import Warehouse
from vergence.streaming import tables
from vergence.streaming.runner import process_available_data, read_stream


def _refresh_and_join_salons(
    stream: tables.StreamingTable, warehouse: Warehouse, data_dir: str
) -> DataFrame:
    """Process available data and return the rows of currently known salons with their markets.

    The stored table identifies salons only by code, so registering a salon late or moving it to
    another market does not require replaying the stream.
    """
    stored_df = process_available_data(stream, warehouse)
    enriched_df = filter_to_salons(
        stored_df, open_tables(warehouse.spark, data_dir).salons
    )
    return enriched_df.select(
        *stream.keys, "area", *stored_df.drop(*stream.keys).columns
    )


def stream_booking_upsert(
    spark: SparkSession,
    inbox: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each booking's latest state from a stream of visits."""
    visits = read_stream(spark, "visits", inbox, files_per_batch)
    return process_available_data(
        tables.booking_states(visits), Warehouse(spark, target)
    )


def stream_rebooking_watch(
    spark: SparkSession,
    inbox: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the list of clients who cancelled and have not rebooked."""
    visits = read_stream(spark, "visits", inbox, files_per_batch)
    return process_available_data(
        tables.rebooking_watch(visits), Warehouse(spark, target)
    )


def stream_booking_velocity(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each salon's trailing seven-day count of new bookings."""
    visits = read_stream(spark, "visits", inbox, files_per_batch)
    return _refresh_and_join_salons(
        tables.booking_velocity(visits), Warehouse(spark, target), data_dir
    )


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily revenue, order and glasses totals per salon from a stream of order lines."""
    order_lines = read_stream(spark, "order_lines", inbox, files_per_batch)
    return _refresh_and_join_salons(
        tables.daily_sales(order_lines), Warehouse(spark, target), data_dir
    )
