"""Full refresh and reconciliation of the warehouse tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.functions.numbers import money
from vergence.marts import catalog
from vergence.marts.catalog import WAREHOUSE_TABLES, WarehouseTable
from vergence.marts.extracts import LAST_YEAR
from vergence.model import facts
from vergence.model.periods import REPORTING_PERIOD
from vergence.operators.totals import sum_by_key
from vergence.session import run_concurrently
from vergence.sources.tables import Tables
from vergence.storage.inventory import compute_table_stats, log_row_counts
from vergence.storage.store import TableStore
from vergence.storage.warehouse import Warehouse

LOAD_LOG = "etl_log"
PREVIEW_ROWS = 10
SOURCES = ("order_lines", "visits", "customer_profiles", "footfall", "salons")
RECONCILED_TABLES = (
    catalog.SALES_RAW,
    catalog.EVENTS_RAW,
    catalog.SALES_MONTHLY,
    catalog.EVENTS_MONTHLY,
)

_DATE_COLUMNS = {table.name: table.date_column for table in WAREHOUSE_TABLES}


@dataclass(frozen=True)
class DryRunResult:
    """Summary of the tables a refresh would write.

    Attributes:
        counts: The row count and date range of every table, as in the load log.
        previews: The first rows of the two monthly marts, keyed by table name.
    """

    counts: DataFrame
    previews: Mapping[str, DataFrame]


def _select_tables(skip_raw: bool, last_year: int) -> list[WarehouseTable]:
    tables = catalog.warehouse_tables(last_year)
    return [table for table in tables if not (skip_raw and table.is_raw)]


def stage_sources(sources: Tables, staging: Warehouse) -> Tables:
    """Copy the refresh's source tables into ``staging``, and return the staged copies.

    A live database is then read only once, so all marts and extracts see the same rows.
    """
    writes = {
        name: partial(staging.replace, name, getattr(sources, name)) for name in SOURCES
    }
    return Tables(run_concurrently(staging.spark, writes).__getitem__)


def dry_run(
    sources: Tables, skip_raw: bool = False, last_year: int = LAST_YEAR
) -> DryRunResult:
    """Compute every table without writing anything."""
    table_dfs = {
        table.name: table.rows(sources) for table in _select_tables(skip_raw, last_year)
    }
    previews = {
        name: table_dfs[name]
        .orderBy(F.asc_nulls_last(sort_key), "month")
        .limit(PREVIEW_ROWS)
        for name, sort_key in (
            ("events_monthly", "pos"),
            ("sales_monthly", "sale_team"),
        )
    }
    return DryRunResult(compute_table_stats(table_dfs, _DATE_COLUMNS), previews)


def write_tables(
    sources: Tables, store: TableStore, tables: Sequence[WarehouseTable]
) -> dict[str, DataFrame]:
    """Overwrite ``tables`` concurrently and independently, then read them back from the store."""
    writes = {table.name: partial(table.refresh, sources, store) for table in tables}
    return run_concurrently(store.spark, writes)


def refresh(
    sources: Tables,
    store: TableStore,
    run_at: datetime,
    skip_raw: bool = False,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Rebuild the warehouse, append a row per table to the load log and return those rows.

    Each table is replaced atomically, so an interrupted run is safe to rerun. ``skip_raw`` leaves
    the row-level extracts unchanged. The logged statistics are computed from the tables read back
    from the store, not from the DataFrames sent to it.
    """
    stats = compute_table_stats(
        write_tables(sources, store, _select_tables(skip_raw, last_year)), _DATE_COLUMNS
    )
    run_timestamp = F.lit(run_at.isoformat(sep=" ")).cast("timestamp_ntz")
    return store.append(LOAD_LOG, stats.withColumn("run_at", run_timestamp).coalesce(1))


def reconcile(store: TableStore) -> DataFrame:
    """Reconcile the stored marts with their city totals and the raw extracts by month.

    Marts also include rows without a salon code, which the extracts omit, and codes without a city,
    such as the web shop. A month is ``balanced`` if the mart and extract totals still match.
    """
    stored_tables = {table.name: table.read(store) for table in RECONCILED_TABLES}
    log_row_counts(stored_tables)

    def get_mart_metrics(name: str, measure: str, metric: str) -> DataFrame:
        city_value = F.when(F.col("city").isNotNull(), F.col(measure))
        return stored_tables[name].withColumns(
            {f"mart_{metric}": F.col(measure), f"city_{metric}": city_value}
        )

    booking_cols, revenue_cols = (
        [f"{prefix}_{metric}" for prefix in ("mart", "city", "raw")]
        for metric in ("bookings", "revenue")
    )
    raw_bookings = facts.slots(stored_tables["events_raw"], REPORTING_PERIOD)
    raw_lines = facts.sale_lines(stored_tables["sales_raw"], REPORTING_PERIOD)
    monthly_totals = sum_by_key(
        get_mart_metrics("events_monthly", "total", "bookings"),
        get_mart_metrics("sales_monthly", "revenue_gross", "revenue"),
        raw_bookings.withColumn("raw_bookings", F.lit(1)),
        raw_lines.withColumnRenamed(facts.PRICE, "raw_revenue"),
        by=["month"],
        measures=[*booking_cols, *revenue_cols],
    )
    bookings_match = F.col("mart_bookings") == F.col("raw_bookings")
    revenue_matches = F.col("mart_revenue") == F.col("raw_revenue")
    return monthly_totals.select(
        "month",
        *booking_cols,
        *map(money, revenue_cols),
        (bookings_match & revenue_matches).alias("balanced"),
    )
