"""Helpers that conform both platforms' ad reports to common cost, month and market columns."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.functions.dates import truncate_to_month
from vergence.model import codes
from vergence.model.periods import ALL_TIME, Period
from vergence.operators.joins import join_dimension

COST = "decimal(18,6)"
_MICRO = Decimal("0.000001")


def is_social() -> Column:
    """Return a predicate matching rows from the social platform."""
    return F.col("platform") == codes.SOCIAL


def is_search() -> Column:
    """Return a predicate matching rows from the search platform."""
    return F.col("platform") == codes.SEARCH


def search_cost() -> Column:
    """Convert the search platform's ``cost_micros`` to an exact decimal currency amount."""
    return F.col("cost_micros").cast("decimal(19,0)") * F.lit(_MICRO)


def with_cost(ad_reports: DataFrame) -> DataFrame:
    """Add ``month`` and ``cost``, taking the cost from ``spend`` or, if null, ``cost_micros``."""
    return ad_reports.withColumns(
        {
            "month": truncate_to_month("report_date"),
            "cost": F.coalesce("spend", search_cost()),
        }
    )


def with_market(
    df: DataFrame, places: DataFrame, region_col: str = "region_code"
) -> DataFrame:
    """Add the ``area`` each region maps to, or null if the region is unknown or has no salon.

    City codes are never used as the join key because they are not unique across regions.
    """
    markets = places.select(F.col("place_code").alias(region_col), "area")
    return join_dimension(df, markets, region_col, "left")


def campaign_rows(ad_reports: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return daily campaign rows, which sum to total account spend."""
    is_campaign = F.col("report") == codes.CAMPAIGN_REPORT
    return with_cost(ad_reports.where(is_campaign & period.covers("report_date")))


def regional_rows(
    ad_reports: DataFrame, places: DataFrame, period: Period
) -> DataFrame:
    """Return daily regional rows that map to a market, with the market's ``area``."""
    is_regional = F.col("report") == codes.REGION_REPORT
    regional = with_cost(ad_reports.where(is_regional & period.covers("report_date")))
    return with_market(regional, places).where(F.col("area").isNotNull())


def market_rows(
    ad_reports: DataFrame, places: DataFrame, salons: DataFrame, period: Period
) -> DataFrame:
    """Return ``regional_rows`` filtered to the markets in ``salons``."""
    regional = regional_rows(ad_reports, places, period)
    return join_dimension(regional, salons.select("area"), "area", "left_semi")
