"""Brand search and organic traffic metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.dates import truncate_to_month
from vergence.functions.numbers import growth, safe_divide, share
from vergence.functions.text import has_text
from vergence.model import codes, searches
from vergence.model.network import filter_to_salons
from vergence.model.periods import ALL_TIME
from vergence.operators.joins import join_dimension
from vergence.operators.ranking import top_rows
from vergence.operators.totals import sum_by_key, union_by_name
from vergence.session import checkpointed

# Lookback period for the organic traffic trend.
TREND_MONTHS = 8


def _months_spanned(df: DataFrame) -> DataFrame:
    """Return one row with a ``months`` array running from the first to the last month in ``df``."""
    months = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    return df.agg(months.alias("months"))


def brand_barometer(
    search_queries: DataFrame,
    bookings: DataFrame,
    salons: DataFrame,
    brand: str = codes.BRAND,
) -> DataFrame:
    """Compare each market's monthly bookings with clicks on queries for the brand and its city.

    A positive ``brand_gap`` means the market's share of bookings exceeds its share of brand
    clicks, which indicates reliance on paid traffic.
    """
    month_range = _months_spanned(
        search_queries.select(truncate_to_month("search_date").alias("month"))
    )
    calendar = (
        salons.select("area", month_range.scalar().alias("months"))
        .select("area", F.explode("months").alias("month"))
        .withColumn("in_span", F.lit(1))
    )
    monthly_totals = sum_by_key(
        calendar,
        searches.brand_clicks(search_queries, salons, ALL_TIME, brand),
        filter_to_salons(bookings, salons),
        by=["area", "month"],
        measures=["brand_clicks", "bookings", "in_span"],
    )
    previous_clicks = F.lag("brand_clicks").over(
        Window.partitionBy("area").orderBy("month")
    )
    return (
        monthly_totals.where(F.col("in_span") > 0)
        .drop("in_span")
        .withColumn("mom", growth("brand_clicks", previous_clicks))
        .withColumn(
            "brand_gap", share("bookings", "month") - share("brand_clicks", "month")
        )
    )


def organic_health(
    site_traffic: DataFrame, search_queries: DataFrame, brand: str = codes.BRAND
) -> DataFrame:
    """Compute monthly organic sessions, their trend, search click-through rate and brand share.

    Queries anonymized by the search engine count in the totals but not in the brand share.
    """
    sessions = site_traffic.select(
        truncate_to_month("traffic_date").alias("month"),
        F.when(F.col("channel") == codes.ORGANIC, F.col("sessions")).alias(
            "organic_sessions"
        ),
    )
    search_results = search_queries.select(
        truncate_to_month("search_date").alias("month"),
        "clicks",
        "impressions",
        F.when(searches.contains_brand(brand), F.col("clicks")).alias("brand_clicks"),
        F.when(F.col("search_query").isNotNull(), F.col("clicks")).alias(
            "visible_clicks"
        ),
    )
    combined = union_by_name(sessions, search_results)
    measures = [name for name in combined.columns if name != "month"]
    monthly_totals = checkpointed(sum_by_key(combined, by=["month"], measures=measures))
    calendar = _months_spanned(monthly_totals).select(
        F.explode("months").alias("month")
    )
    month_window = Window.orderBy("month")
    organic = F.col("organic_sessions")
    return sum_by_key(calendar, monthly_totals, by=["month"], measures=measures).select(
        "month",
        organic,
        "clicks",
        "impressions",
        safe_divide("clicks", "impressions").alias("ctr"),
        safe_divide("brand_clicks", "visible_clicks").alias("brand_share"),
        growth(organic, F.lag(organic, TREND_MONTHS).over(month_window)).alias(
            f"change_{TREND_MONTHS}m"
        ),
        (1 - safe_divide(organic, F.max(organic).over(month_window))).alias(
            "fall_from_peak"
        ),
    )


def _nonbrand_results(search_queries: DataFrame, brand: str) -> DataFrame:
    return (
        search_queries.where(~searches.contains_brand(brand))
        .withColumn("query", F.trim(F.lower("search_query")))
        .where(has_text("query"))
    )


def _search_metrics() -> list[Column]:
    """Return aggregate expressions for clicks, impressions, CTR and impression-weighted position."""
    position = F.col("avg_position")
    weight = F.when(position.isNotNull() & ~F.isnan(position), F.col("impressions"))
    return [
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        safe_divide(F.sum("clicks"), F.sum("impressions")).alias("ctr"),
        safe_divide(F.sum(position * weight), F.sum(weight)).alias("position"),
    ]


def top_nonbrand_queries(
    search_queries: DataFrame, k: int = 100, brand: str = codes.BRAND
) -> DataFrame:
    """Return the top ``k`` non-brand queries by clicks, with their average position."""
    query_metrics = (
        _nonbrand_results(search_queries, brand)
        .groupBy("query")
        .agg(*_search_metrics())
    )
    top_queries = top_rows(query_metrics, k, [F.desc("clicks"), "query"], "query_rank")
    return top_queries.select("query_rank", *query_metrics.columns)


def query_position_trend(
    search_queries: DataFrame, k: int = 100, brand: str = codes.BRAND
) -> DataFrame:
    """Compute the monthly search position of each query in ``top_nonbrand_queries``.

    ``places_gained`` is the change since the query's last month with a non-null position. It is
    positive when the ranking improved.
    """
    top_queries = top_nonbrand_queries(search_queries, k, brand).select(
        "query_rank", "query"
    )
    prior_months_window = (
        Window.partitionBy("query")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_position = F.last("position", ignorenulls=True).over(prior_months_window)
    return (
        join_dimension(_nonbrand_results(search_queries, brand), top_queries, "query")
        .groupBy("query_rank", "query", truncate_to_month("search_date").alias("month"))
        .agg(*_search_metrics())
        .withColumn("places_gained", previous_position - F.col("position"))
    )
