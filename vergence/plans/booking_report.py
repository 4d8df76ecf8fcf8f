"""Build the booking report from four exports: bookings, orders, basket values and lens volumes."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.functions.numbers import mean, money, total
from vergence.model import codes
from vergence.operators.joins import join_dimension
from vergence.operators.totals import sum_by_key, union_by_name
from vergence.session import run_concurrently
from vergence.sources.orders_export import load_orders
from vergence.sources.sheets import SHEET_TRANSFORMS, get_data_rows, load_sheet
from vergence.storage.exports import export_json, nest_sections
from vergence.storage.warehouse import Warehouse

# Maps each monthly bookings section to its grouping column.
MONTHLY_SECTIONS = {
    "monthly_by_salon": "pos_code",
    "monthly_by_source": "source",
    "monthly_by_location_type": "location_type",
}


def _load_exports(
    sheet_rows: DataFrame,
    phone_orders: DataFrame,
    salons: DataFrame,
    warehouse: Warehouse,
) -> dict[str, DataFrame]:
    """Write the four conformed tables and return rows with a non-null ``pos_code`` and ``year``."""
    load_tasks = {
        name: partial(load_sheet, name, sheet_rows, salons, warehouse)
        for name in SHEET_TRANSFORMS
    }
    load_tasks["orders"] = partial(load_orders, phone_orders, salons, warehouse)
    exports = run_concurrently(warehouse.spark, load_tasks)
    for export_name, date_col in (("lens", "month"), ("orders", "order_date")):
        exports[export_name] = exports[export_name].withColumn("year", F.year(date_col))
    return {
        name: df.dropna(subset=["pos_code", "year"]) for name, df in exports.items()
    }


def _aggregate_salon_yearly(
    exports: Mapping[str, DataFrame], salons: DataFrame
) -> DataFrame:
    status = F.col("status_post")
    metrics = {
        "bookings": F.count("registration_date"),
        "done": F.count_if(status == codes.DONE),
        "canceled": F.count_if(status == codes.CANCELED),
        "mean_lead_days": F.avg("lead_time_days"),
        "orders": F.count("order_date"),
        "revenue": money(total("revenue")),
        "basket_aov": mean("aov"),
        "lens_volume": total("volume"),
    }
    yearly_metrics = (
        union_by_name(*exports.values())
        .groupBy("pos_code", "year")
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
    )
    enriched = join_dimension(
        yearly_metrics, salons.select("pos_code", "area"), "pos_code"
    )
    return enriched.select("pos_code", "year", "area", *metrics)


def _count_read_and_dropped_rows(
    sheet_rows: DataFrame, phone_orders: DataFrame, exports: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each export's source rows and how many of them were dropped from the report."""
    source_rows = {name: get_data_rows(sheet_rows, name) for name in SHEET_TRANSFORMS}
    used_rows = {
        name: exports[name].select("file_name", "row_no").distinct()
        for name in SHEET_TRANSFORMS
    }
    dfs_by_measure = {
        "rows_read": {**source_rows, "orders": phone_orders},
        "rows_used": {**used_rows, "orders": exports["orders"]},
    }
    indicator_dfs = [
        df.select(F.lit(export_name).alias("export"), F.lit(1).alias(measure))
        for measure, dfs in dfs_by_measure.items()
        for export_name, df in dfs.items()
    ]
    rows_dropped = (F.col("rows_read") - F.col("rows_used")).alias("rows_dropped")
    counts = sum_by_key(*indicator_dfs, by=["export"], measures=list(dfs_by_measure))
    return counts.select("export", "rows_read", rows_dropped)


def build_report(
    sheet_rows: DataFrame,
    phone_orders: DataFrame,
    salons: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Load the exports, publish the report as one JSON document and read it back.

    The report contains only aggregates, with no names, phone numbers or client ids.
    """
    exports = _load_exports(sheet_rows, phone_orders, salons, warehouse)
    sections = {
        "loads": _count_read_and_dropped_rows(sheet_rows, phone_orders, exports),
        "salons": _aggregate_salon_yearly(exports, salons),
        **{
            section: exports["bookings"]
            .groupBy("month", group_col)
            .agg(F.count("*").alias("bookings"))
            for section, group_col in MONTHLY_SECTIONS.items()
        },
    }
    return export_json(nest_sections(sections), warehouse.versions("booking_report"))
