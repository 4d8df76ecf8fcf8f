"""Lazily loaded source tables for a single run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vergence.sources.schemas import SOURCE_SCHEMAS
from vergence.storage.store import TableStore


class Tables:
    """Source tables exposed as attributes, each loaded by ``open_table`` on first access."""

    order_lines: DataFrame
    visits: DataFrame
    customer_profiles: DataFrame
    footfall: DataFrame
    phone_orders: DataFrame
    sheet_rows: DataFrame
    ad_reports: DataFrame
    search_queries: DataFrame
    site_traffic: DataFrame
    reviews: DataFrame
    salons: DataFrame
    places: DataFrame

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = open_table

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(f"There is no source table called {name!r}")
        table = self._open_table(name)
        setattr(self, name, table)
        return table


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the ``<name>.parquet`` source tables in ``data_dir`` with their declared schemas."""
    return Tables(
        lambda name: spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            f"{data_dir}/{name}.parquet"
        )
    )


def open_database_tables(store: TableStore) -> Tables:
    """Open the source tables or views in a database with their declared schemas."""
    return Tables(lambda name: store.read(name, SOURCE_SCHEMAS[name]))
