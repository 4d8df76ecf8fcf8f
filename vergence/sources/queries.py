"""Ingestion jobs for spreadsheets and exported files.

Sheets are read from the ``sheet_rows`` table in ``data_dir``, or from CSV ``files`` if provided.
"""

from pyspark.sql import DataFrame, SparkSession

from vergence.sources import ad_geo_export, orders_export, sheets
from vergence.sources.tables import open_tables
from vergence.storage.warehouse import Warehouse


def _run_sheet_load(
    spark: SparkSession,
    sheet: str,
    data_dir: str,
    target: str | None,
    files: str | None,
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    sheet_rows = (
        sheets.read_sheet_files(spark, files, sheet) if files else tables.sheet_rows
    )
    return sheets.load_sheet(sheet, sheet_rows, tables.salons, Warehouse(spark, target))


def bookings_sheet_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load the bookings spreadsheets into a typed table with salon, market and lead time."""
    return _run_sheet_load(spark, "bookings", data_dir, target, files)


def basket_sheet_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Unpivot and store the salon-by-year basket sheets, with each salon's growth."""
    return _run_sheet_load(spark, "basket", data_dir, target, files)


def lens_sheet_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Unpivot and store the salon-by-month lens sheets, with monthly totals and shares."""
    return _run_sheet_load(spark, "lens", data_dir, target, files)


def orders_file_load(
    spark: SparkSession,
    data_dir: str,
    files: str,
    target: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Load orders from the CSV ``files`` into a typed table with salon and date."""
    orders = orders_export.read_orders_export(spark, files, splittable)
    salons = open_tables(spark, data_dir).salons
    return orders_export.load_orders(orders, salons, Warehouse(spark, target))


def ad_geo_file_load(
    spark: SparkSession, data_dir: str, files: str, bundled: bool = False
) -> DataFrame:
    """Return search cost and conversions per region and month from the UTF-16 export ``files``."""
    export_rows = ad_geo_export.read_ad_geo_exports(spark, files, bundled)
    return ad_geo_export.regional_costs(
        export_rows, open_tables(spark, data_dir).places
    )
