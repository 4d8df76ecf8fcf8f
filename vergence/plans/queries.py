"""Entry points for end-to-end jobs that run on a directory of source tables.

``target`` is the output warehouse directory. If omitted, a job writes to a new directory under
``spark.checkpoint.dir``, which is useful for trial runs. The CLI requires a target.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vergence.marts.extracts import LAST_YEAR
from vergence.marts.marketing import MARKETING_TABLES, union_marketing_tables
from vergence.model import codes
from vergence.model.periods import (
    DEFAULT_AS_OF,
    REPORTING_PERIOD,
    history,
    whole_months,
    whole_years,
)
from vergence.model.selection import NO_FILTERS, Selection
from vergence.plans import booking_report, city_dashboard, filtered_dashboard, refresh
from vergence.plans.dashboard_export import DEFAULT_SECTIONS, export_sections
from vergence.plans.incremental_sales import IncrementalSales
from vergence.plans.orders_audit import audit_orders
from vergence.sources.orders_export import read_orders_export
from vergence.sources.tables import open_tables
from vergence.storage.inventory import log_row_counts
from vergence.storage.warehouse import Warehouse


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    skip_raw: bool = False,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Rebuild the marts, extracts and salon dimension, and return this run's load log."""
    sources = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, target)
    return refresh.refresh(sources, warehouse, datetime.now(), skip_raw, last_year)


def marketing_warehouse_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the seven marketing tables, read them back and return their union."""
    sources = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, target)
    stored_tables = refresh.write_tables(sources, warehouse, MARKETING_TABLES)
    log_row_counts(stored_tables)
    return union_marketing_tables(stored_tables)


def orders_export_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Reconcile the orders export with the order lines, and write the mismatched orders."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, target)
    return audit_orders(
        tables.phone_orders, tables.order_lines, history(as_of), warehouse
    )


def warehouse_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the booking and sales tables, then reconcile their monthly totals."""
    warehouse = Warehouse(spark, target)
    refresh.write_tables(
        open_tables(spark, data_dir), warehouse, refresh.RECONCILED_TABLES
    )
    return refresh.reconcile(warehouse)


def city_dashboard_build(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Publish a JSON document per market, and return the documents' monthly series."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, target)
    documents = city_dashboard.build_dashboard(tables, warehouse, as_of)
    return documents.select("area", F.inline("monthly"))


def filtered_dashboard_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = 2024,
    first_month: date = date(2024, 11, 1),
    last_month: date = date(2025, 9, 1),
) -> DataFrame:
    """Write sections per location and customer type for a year, all time and a month range."""
    periods = {
        str(year): whole_years(year, year),
        codes.ALL: REPORTING_PERIOD,
        codes.CUSTOM: whole_months(first_month, last_month),
    }
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, target)
    return filtered_dashboard.write_sections(tables, warehouse, periods)


def selection_dashboard_build(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
    selection: Selection = NO_FILTERS,
    details: bool = False,
) -> DataFrame:
    """Write the sections for one selection, by default the network's last twelve months."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, target)
    return filtered_dashboard.write_selection(
        tables, warehouse, selection, as_of, details
    )


def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
    sections: Sequence[str] = DEFAULT_SECTIONS,
) -> DataFrame:
    """Publish dashboard sections as CSV, TSV and JSON per market, and return their manifest."""
    return export_sections(
        open_tables(spark, data_dir), Warehouse(spark, target), as_of, sections
    )


def section_csv_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each market's model sales as CSV and TSV, and return the rows of the CSV files."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, target)
    return city_dashboard.export_model_sales(tables, warehouse)["csv"]


def booking_report_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    order_files: str | None = None,
) -> DataFrame:
    """Publish the JSON report built from the four exports, and return its salons section.

    If ``order_files`` is set, orders are read from the CSV export at that path.
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, target)
    orders = (
        read_orders_export(spark, order_files) if order_files else tables.phone_orders
    )
    report = booking_report.build_report(
        tables.sheet_rows, orders, tables.salons, warehouse
    )
    return report.select(F.inline("salons"))


def sales_delivery_merge(
    spark: SparkSession, data_dir: str, delivery: int, target: str | None = None
) -> DataFrame:
    """Merge a batch of order lines, identified by ``delivery``, into the monthly sales mart."""
    sales = IncrementalSales(Warehouse(spark, target))
    sales.merge(open_tables(spark, data_dir).order_lines, delivery)
    return sales.read()
