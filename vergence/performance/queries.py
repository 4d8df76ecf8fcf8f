"""Entry points that run the performance reports on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vergence.model import codes
from vergence.model.periods import (
    DEFAULT_AS_OF,
    REPORTING_PERIOD,
    last_months,
    quick_periods,
)
from vergence.model.selection import NO_FILTERS, Selection
from vergence.performance import cards, kpis, markets, salons, sections
from vergence.sources.tables import open_tables


def daily_activity(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return bookings and sales per salon and day, starting 90 days before ``as_of``."""
    tables = open_tables(spark, data_dir)
    sources = tables.visits, tables.order_lines, tables.customer_profiles, tables.salons
    return kpis.daily_activity(
        kpis.aggregate_salon_daily(*sources, kpis.get_recent_period(as_of))
    )


def drill_down(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return bookings and sales at every time grain and level of the network."""
    tables = selection.of(open_tables(spark, data_dir))
    period = selection.period(REPORTING_PERIOD)
    aggregates = kpis.drill_down(
        tables.visits, tables.order_lines, tables.salons, period
    )
    return selection.covered(aggregates)


def series_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer types, product mix and ad spend at every time grain and level."""
    return sections.series_drill_down(open_tables(spark, data_dir))


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Return headline KPIs for every combination of the filters not set in ``selection``."""
    tables = selection.place().of(open_tables(spark, data_dir))
    periods = quick_periods(as_of)
    if selection.first_month or selection.last_month:
        periods = {codes.CUSTOM: selection.period(last_months(as_of))}
    sources = tables.visits, tables.order_lines, tables.customer_profiles, tables.salons
    return selection.of_type(selection.covered(kpis.kpi_summary(*sources, periods)))


def city_cards(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Return a KPI card per market, by default for the last twelve months."""
    return cards.city_cards(open_tables(spark, data_dir), as_of, selection)


def salon_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row of KPIs per salon."""
    tables = open_tables(spark, data_dir)
    return salons.salon_summary(tables.visits, tables.order_lines, tables.salons, as_of)


def format_comparison(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare mall stores with street stores."""
    tables = open_tables(spark, data_dir)
    return salons.format_comparison(
        tables.visits, tables.order_lines, tables.salons, as_of
    )


def revenue_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and bookings per square metre of sales floor."""
    tables = open_tables(spark, data_dir)
    return salons.revenue_per_m2(tables.visits, tables.order_lines, tables.salons)


def market_floor_efficiency(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each market's revenue and bookings per square metre, along with its ad spend."""
    return salons.market_floor_efficiency(
        open_tables(spark, data_dir), last_months(as_of)
    )


def growth_potential(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each market's headroom in booking volume and average order value (AOV)."""
    tables = open_tables(spark, data_dir)
    period = last_months(as_of)
    return markets.growth_potential(
        tables.visits, tables.order_lines, tables.salons, period
    )


def compare_cities(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare metrics for every pair of markets."""
    tables = open_tables(spark, data_dir)
    period = last_months(as_of)
    metrics = markets.market_metrics(
        tables.visits, tables.order_lines, tables.salons, period
    )
    return markets.compare_cities(metrics)


def city_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag markets whose cancellations, sales or AOV are outliers within the network."""
    tables = open_tables(spark, data_dir)
    period = last_months(as_of)
    metrics = markets.market_metrics(
        tables.visits, tables.order_lines, tables.salons, period
    )
    return markets.city_anomalies(metrics)


def city_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score each market on eight metrics relative to the network mean."""
    return markets.city_scorecard(open_tables(spark, data_dir), last_months(as_of))


def action_items(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank each market's growth levers by estimated revenue uplift."""
    tables = open_tables(spark, data_dir)
    period = last_months(as_of)
    return markets.action_items(
        tables.visits, tables.order_lines, tables.salons, period
    )
