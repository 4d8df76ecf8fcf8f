"""Organic search queries, classified by brand and attributed to markets by city name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.functions.dates import truncate_to_month
from vergence.functions.text import normalise_text
from vergence.model import codes
from vergence.model.periods import Period


def contains_brand(brand: str = codes.BRAND) -> Column:
    """True where ``search_query`` contains the brand, ignoring case; null for a hidden query."""
    return F.lower("search_query").contains(brand.lower())


def market_clicks(
    search_queries: DataFrame,
    salons: DataFrame,
    period: Period,
    brand: str = codes.BRAND,
) -> DataFrame:
    """Return ``area``, ``month``, ``is_brand`` and ``clicks`` for queries containing a salon city.

    Case and diacritics are ignored. A query matching several cities counts once per market.
    Salon cities are passed to the tasks as one array via a scalar subquery to avoid a nested loop
    join, and each distinct query is matched only once per month.
    """
    cities = salons.agg(
        F.collect_set(F.struct(normalise_text("city").alias("name"), "area"))
    ).scalar()
    monthly_queries = (
        search_queries.where(period.covers("search_date"))
        .groupBy("search_query", truncate_to_month("search_date").alias("month"))
        .agg(F.sum("clicks").alias("clicks"))
        .withColumns({"text": normalise_text("search_query"), "cities": cities})
    )
    matched_cities = F.filter(
        "cities", lambda city: F.col("text").contains(city["name"])
    )
    area = F.explode(F.array_distinct(matched_cities["area"])).alias("area")
    is_brand = F.col("text").contains(normalise_text(F.lit(brand))).alias("is_brand")
    return monthly_queries.select(area, "month", is_brand, "clicks")


def brand_clicks(
    search_queries: DataFrame,
    salons: DataFrame,
    period: Period,
    brand: str = codes.BRAND,
) -> DataFrame:
    """Filter ``market_clicks`` to branded queries and rename ``clicks`` to ``brand_clicks``."""
    branded_queries = market_clicks(search_queries, salons, period, brand).where(
        "is_brand"
    )
    return branded_queries.withColumnRenamed("clicks", "brand_clicks")
