"""Entry points that build the marts and extracts from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from vergence.marts import activity, customers
from vergence.marts.extracts import FIRST_EVENT_YEAR, FIRST_SALE_YEAR, LAST_YEAR
from vergence.model.periods import whole_years
from vergence.sources.tables import open_tables
from vergence.storage.warehouse import Warehouse


def events_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per salon and month by status and channel."""
    tables = open_tables(spark, data_dir)
    return activity.events_monthly(tables.visits, tables.salons)


def sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and product breakdowns by sales team and month."""
    tables = open_tables(spark, data_dir)
    return activity.sales_monthly(tables.order_lines, tables.salons)


def traffic_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate footfall by salon and month."""
    tables = open_tables(spark, data_dir)
    return activity.traffic_monthly(tables.footfall, tables.salons)


def product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by salon, quarter and frame model."""
    tables = open_tables(spark, data_dir)
    return activity.product_trends(tables.order_lines, tables.salons)


def customers_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the customer base by home city."""
    return customers.customers_city(open_tables(spark, data_dir).customer_profiles)


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by postal prefix and home city."""
    return customers.geo_coverage(open_tables(spark, data_dir).customer_profiles)


def demographics_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings by salon, year, age band and sex."""
    tables = open_tables(spark, data_dir)
    return customers.demographics_temporal(
        tables.visits, tables.customer_profiles, tables.salons
    )


def sales_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate glasses sales by salon, year, age band and sex."""
    tables = open_tables(spark, data_dir)
    return customers.sales_demographics(
        tables.order_lines, tables.customer_profiles, tables.salons
    )
