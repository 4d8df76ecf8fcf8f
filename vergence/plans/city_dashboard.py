"""Build the city dashboard data: one JSON document per market, plus downloadable sections."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.bookings.capacity import HORIZON_DAYS, fill_rate_bands, salon_outlook
from vergence.customers.demographics import age_city_matrix
from vergence.functions.numbers import safe_divide
from vergence.marketing.search import brand_barometer
from vergence.marketing.spend import ad_spend_monthly
from vergence.model import ads, codes, facts
from vergence.model.facts import BASKET_MEASURES, CONSTRUCTION_MEASURES
from vergence.model.network import sum_by_market_month, with_salon
from vergence.model.periods import (
    ALL_TIME,
    REPORTING_PERIOD,
    Period,
    history,
    last_months,
    next_days,
)
from vergence.operators.joins import join_dimension
from vergence.performance.kpis import (
    daily_activity,
    get_recent_period,
    aggregate_salon_daily,
)
from vergence.performance.salons import floor_productivity
from vergence.products.models import model_sales, top_models
from vergence.session import checkpointed, run_concurrently
from vergence.sources.tables import Tables
from vergence.storage.exports import (
    SEPARATORS,
    export_delimited,
    export_json,
    nest_sections,
)
from vergence.storage.headers import get_headers
from vergence.storage.inventory import log_row_counts
from vergence.storage.warehouse import Warehouse

INPUT_TABLES = (
    "visits",
    "order_lines",
    "customer_profiles",
    "salons",
    "ad_reports",
    "places",
    "search_queries",
)


def build_monthly_series(
    salon_daily: DataFrame, tables: Tables, period: Period
) -> DataFrame:
    """Roll up ``aggregate_salon_daily`` and ad spend by month for each market's main chart."""
    booking_measures = ["bookings", "new_bookings", "returning_bookings"]
    return sum_by_market_month(
        tables.salons,
        period,
        salon_daily.where(period.covers("day")),
        ads.market_rows(tables.ad_reports, tables.places, tables.salons, period),
        measures=[
            *booking_measures,
            "cents",
            "cost",
            *BASKET_MEASURES,
            *CONSTRUCTION_MEASURES,
        ],
    ).select(
        "area",
        "month",
        *booking_measures,
        facts.revenue(),
        facts.aov().alias("aov"),
        facts.premium_share().alias("premium_share"),
        F.col("cost").cast("double").alias("spend"),
        safe_divide("cost", "new_bookings").alias("cpa_new"),
    )


def _with_area(report: DataFrame, salons: DataFrame) -> DataFrame:
    """Keep a report's market and salon rows and derive ``area`` from ``level`` and ``scope``."""
    level, scope = F.col("level"), F.col("scope")
    filtered = report.where(level != "network").withColumn(
        "pos", F.when(level == "salon", scope)
    )
    enriched = with_salon(filtered, salons, "area")
    return enriched.withColumn("area", F.coalesce("area", scope)).drop("pos")


def _floor_productivity(salon_daily: DataFrame, salons: DataFrame) -> DataFrame:
    per_m2 = floor_productivity(salon_daily, salons)
    return join_dimension(per_m2, salons.select("pos_code", "area"), "pos_code")


def _move_date_column_first(section: DataFrame) -> DataFrame:
    """Move date columns first, since a document's arrays are sorted by their fields in order."""
    date_cols = [name for name in ("month", "day") if name in section.columns]
    return section.select(*date_cols, *section.drop(*date_cols).columns)


def dashboard_sections(
    tables: Tables, as_of: date
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder per document section, each producing a DataFrame with an ``area`` column.

    Sections derived from daily salon aggregates share one scan of the bookings and sale lines.
    """
    lines = tables.order_lines
    profiles = tables.customer_profiles
    salons = tables.salons
    salon_daily = checkpointed(
        aggregate_salon_daily(tables.visits, lines, profiles, salons, ALL_TIME)
    )
    last_12m = last_months(as_of)
    is_market = F.col("area") != codes.TOTAL
    horizon = next_days(as_of, HORIZON_DAYS)
    outlook = salon_outlook(salon_daily.where(horizon.covers("day")), salons, horizon)
    spend = ad_spend_monthly(tables.ad_reports, tables.places)
    by_salon = salon_daily.drop("area")
    return {
        "monthly": lambda: build_monthly_series(salon_daily, tables, history(as_of)),
        "daily_activity": lambda: daily_activity(
            salon_daily.where(get_recent_period(as_of).covers("day"))
        ),
        "age_city_matrix": lambda: age_city_matrix(lines, profiles, salons).where(
            is_market
        ),
        "top_models": lambda: _with_area(top_models(lines, salons, last_12m), salons),
        "fill_rate": lambda: _with_area(fill_rate_bands(outlook), salons),
        "brand_barometer": lambda: brand_barometer(
            tables.search_queries, by_salon, salons
        ),
        "revenue_per_m2": lambda: _floor_productivity(
            salon_daily.where(REPORTING_PERIOD.covers("day")), salons
        ),
        "ad_spend": lambda: join_dimension(
            spend, salons.select("area"), "area", "left_semi"
        ),
    }


def build_dashboard(tables: Tables, warehouse: Warehouse, as_of: date) -> DataFrame:
    """Publish one JSON document per market and read the documents back."""
    log_row_counts({name: getattr(tables, name) for name in INPUT_TABLES})

    def materialize(builder: Callable[[], DataFrame]) -> DataFrame:
        return checkpointed(_move_date_column_first(builder()))

    builders = dashboard_sections(tables, as_of).items()
    sections = run_concurrently(
        warehouse.spark, {name: partial(materialize, b) for name, b in builders}
    )
    documents = nest_sections(sections, ["area"]).withColumn("as_of", F.lit(as_of))
    return export_json(documents, warehouse.versions("city_dashboard"), per="area")


def export_model_sales(tables: Tables, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish each market's model sales in every delimited format and read each format back."""
    section = checkpointed(
        model_sales(tables.order_lines, tables.salons, REPORTING_PERIOD)
    )

    def export_format(fmt: str) -> DataFrame:
        output = warehouse.versions(f"model_sales_{fmt}")
        return export_delimited(
            section, output, get_headers(section), "area", SEPARATORS[fmt]
        )

    return run_concurrently(
        warehouse.spark, {fmt: partial(export_format, fmt) for fmt in SEPARATORS}
    )
