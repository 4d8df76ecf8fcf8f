"""Write the dashboard sections and headline KPIs for one filter combination or all of them."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.bookings.capacity import fill_rate
from vergence.customers.demographics import age_city_matrix
from vergence.customers.retention import new_vs_returning
from vergence.model import codes
from vergence.model.periods import Period, last_months, whole_months
from vergence.model.selection import Selection
from vergence.performance.kpis import drill_down, kpi_summary
from vergence.performance.sections import build_filtered_sections
from vergence.session import run_concurrently
from vergence.sources.tables import Tables
from vergence.storage.warehouse import Warehouse

SECTIONS_TABLE = "dashboard_sections"
HEADLINES_TABLE = "dashboard_headlines"


def write_sections(
    tables: Tables,
    warehouse: Warehouse,
    periods: Mapping[str, Period],
    predicate: Column | None = None,
) -> DataFrame:
    """Overwrite the sections and headline KPIs with rows matching ``predicate`` (default: all).

    Returns the stored sections. For year-over-year comparison, an open-ended period is capped at
    the last month with a booking or a sale.
    """
    predicate = F.lit(True) if predicate is None else predicate
    sections = warehouse.replace(
        SECTIONS_TABLE, build_filtered_sections(tables, periods).where(predicate)
    )
    [latest_month] = (
        sections.where(F.col("section") == "month").agg(F.max("member")).first()
    )
    last_active = date.fromisoformat(f"{latest_month}-01") if latest_month else date.min
    bounded_periods = {
        label: whole_months(period.first, period.last or max(period.first, last_active))
        for label, period in periods.items()
    }
    sources = tables.visits, tables.order_lines, tables.customer_profiles, tables.salons
    warehouse.replace(
        HEADLINES_TABLE, kpi_summary(*sources, bounded_periods).where(predicate)
    )
    return sections


def write_selection(
    tables: Tables,
    warehouse: Warehouse,
    selection: Selection,
    as_of: date,
    details: bool = False,
) -> DataFrame:
    """Run ``write_sections`` for one selection, by default over the last twelve complete months.

    ``details`` also writes its drill-down, customer split, age matrix and its location's fill rate.
    """
    last_12m = last_months(as_of)
    period = selection.period(last_12m)
    filtered_tables = selection.of(tables)
    location_tables = selection.place().of(tables)
    if details:
        visits = filtered_tables.visits
        lines = filtered_tables.order_lines
        salons = filtered_tables.salons
        profiles = tables.customer_profiles
        reports = {
            "drill_down": selection.covered(drill_down(visits, lines, salons, period)),
            "new_vs_returning": new_vs_returning(
                visits, lines, profiles, salons, period
            ),
            "age_city_matrix": age_city_matrix(lines, profiles, salons, period),
            "fill_rate": selection.covered(
                fill_rate(location_tables.visits, salons, as_of)
            ),
        }
        write_tasks = {
            n: partial(warehouse.replace, f"dashboard_{n}", df)
            for n, df in reports.items()
        }
        run_concurrently(warehouse.spark, write_tasks)
    matches_customer_type = F.col("customer_type") == (
        selection.customer_type or codes.TOTAL
    )
    predicate = matches_customer_type & (F.col("level") == selection.levels()[0])
    label = "12M" if period == last_12m else codes.CUSTOM
    return write_sections(location_tables, warehouse, {label: period}, predicate)
