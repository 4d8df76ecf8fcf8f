"""Cross-market comparison reports for a period, usually the last twelve months.

Each report first aggregates the facts to one row per market, so comparisons across markets run on
a small DataFrame.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import explode_rows
from vergence.functions.numbers import from_cents, mean, safe_divide
from vergence.functions.stats import Z_SCORE_THRESHOLD, z_score
from vergence.model import ads, facts, searches
from vergence.model.facts import (
    BASKET_MEASURES,
    BOOKING_MEASURES,
    CONSTRUCTION_MEASURES,
)
from vergence.model.network import filter_to_salons, monthly_capacity, sum_by_market
from vergence.model.periods import Period
from vergence.operators.totals import union_by_name
from vergence.sources.tables import Tables


def _unpivot_metrics(markets: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Unpivot the metrics to one row per market and ``metric``, with a ``value`` column."""
    metric_cols = [expr.cast("double").alias(name) for name, expr in metrics.items()]
    return markets.select("area", *metric_cols).unpivot("area", None, "metric", "value")


def growth_potential(
    visits: DataFrame, order_lines: DataFrame, salons: DataFrame, period: Period
) -> DataFrame:
    """Average each market's unused share of exam capacity and relative gap to the highest AOV."""
    markets = sum_by_market(
        salons,
        filter_to_salons(facts.activity(visits, order_lines, period), salons),
        monthly_capacity(salons, period),
        measures=["bookings", "capacity", *BASKET_MEASURES],
    ).select("area", "bookings", "capacity", facts.aov().alias("aov"))
    max_aov = F.max("aov").over(Window.partitionBy())
    volume_headroom = safe_divide(F.col("capacity") - F.col("bookings"), "capacity")
    aov_headroom = safe_divide(max_aov - F.col("aov"), max_aov)
    return markets.withColumns(
        {
            "volume_headroom": volume_headroom,
            "aov_headroom": aov_headroom,
            "growth_potential": (volume_headroom + aov_headroom) / 2,
        }
    )


def market_metrics(
    visits: DataFrame, order_lines: DataFrame, salons: DataFrame, period: Period
) -> DataFrame:
    """Return the five market comparison metrics as ``area``, ``metric`` and ``value``."""
    markets = sum_by_market(
        salons,
        filter_to_salons(facts.activity(visits, order_lines, period), salons),
        measures=["cents", *BOOKING_MEASURES, *BASKET_MEASURES, *CONSTRUCTION_MEASURES],
    )
    metrics = {
        "bookings": F.col("bookings"),
        "cancel_rate": safe_divide("canceled", "bookings"),
        "revenue": facts.revenue(),
        "aov": facts.aov(),
        "premium_share": facts.premium_share(),
    }
    return _unpivot_metrics(markets, metrics)


def compare_cities(metrics: DataFrame) -> DataFrame:
    """Compare ``market_metrics`` pairwise across markets, with absolute and relative deltas.

    There is one row per metric and ordered market pair, so size depends only on the salon table.
    """
    other_market = F.struct(
        F.col("area").alias("area_b"), F.col("value").alias("value_b")
    )
    delta = F.col("value") - F.col("value_b")
    return (
        metrics.withColumn(
            "rivals", F.collect_list(other_market).over(Window.partitionBy("metric"))
        )
        .select("area", "metric", "value", F.inline("rivals"))
        .where(F.col("area") != F.col("area_b"))
        .select(
            F.col("area").alias("area_a"),
            "area_b",
            "metric",
            F.col("value").alias("value_a"),
            "value_b",
            delta.alias("delta"),
            safe_divide(delta, "value_b").alias("relative_delta"),
        )
    )


def _with_network_stats(metrics: DataFrame) -> DataFrame:
    network_mean = F.avg("value").over(Window.partitionBy("metric"))
    return metrics.withColumns(
        {"network_mean": network_mean, "z": z_score("value", "metric")}
    )


def city_anomalies(
    metrics: DataFrame, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Flag the ``market_metrics`` whose absolute z-score across markets exceeds ``threshold``."""
    z = F.col("z")
    alert = F.when(z > threshold, "high").when(z < -threshold, "low")
    return _with_network_stats(metrics).withColumn("alert", alert)


def _buyers(order_lines: DataFrame, salons: DataFrame, period: Period) -> DataFrame:
    """Return one row per market and buyer; ``repeaters`` is 1 for purchases on multiple days."""
    return (
        filter_to_salons(
            facts.sale_lines(order_lines, period).dropna(subset="client_id"), salons
        )
        .groupBy("area", "client_id")
        .agg(facts.indicator(F.min("day") < F.max("day")).alias("repeaters"))
        .withColumn("buyers", F.lit(1))
    )


def city_scorecard(tables: Tables, period: Period) -> DataFrame:
    """Score each market on eight metrics. A ``score`` above 1 is better than the network mean."""
    salons = tables.salons
    is_brand = F.col("is_brand")
    clicks = F.col("clicks")
    prior_year_bookings = facts.bookings(tables.visits, period.year_earlier())
    search_clicks = {
        "brand": F.when(is_brand, clicks),
        "organic": F.when(~is_brand, clicks),
    }
    count_measures = [
        "bookings",
        "earlier_bookings",
        "buyers",
        "repeaters",
        *search_clicks,
    ]
    markets = sum_by_market(
        salons,
        filter_to_salons(
            facts.activity(tables.visits, tables.order_lines, period), salons
        ),
        filter_to_salons(prior_year_bookings, salons).withColumnRenamed(
            "bookings", "earlier_bookings"
        ),
        _buyers(tables.order_lines, salons, period),
        ads.market_rows(tables.ad_reports, tables.places, salons, period),
        searches.market_clicks(tables.search_queries, salons, period).withColumns(
            search_clicks
        ),
        measures=[*count_measures, "cost", *BASKET_MEASURES, *CONSTRUCTION_MEASURES],
    )
    metrics = {
        "volume": F.col("bookings"),
        "growth": safe_divide("bookings", "earlier_bookings"),
        "aov": facts.aov(),
        "premium": facts.premium_share(),
        "retention": safe_divide("repeaters", "buyers"),
        "cpa": safe_divide("cost", "bookings"),
        "brand": F.col("brand"),
        "organic": F.col("organic"),
    }
    lower_is_better = F.col("metric") == "cpa"
    score = F.when(lower_is_better, safe_divide("network_mean", "value")).otherwise(
        safe_divide("value", "network_mean")
    )
    return _with_network_stats(_unpivot_metrics(markets, metrics)).select(
        "area", "metric", "value", "network_mean", score.alias("score"), "z"
    )


def action_items(
    visits: DataFrame, order_lines: DataFrame, salons: DataFrame, period: Period
) -> DataFrame:
    """Rank three growth levers per market by the revenue uplift from matching the best market.

    ``stake`` is the revenue gained per unit increase in a lever: a higher AOV applies to every
    line, a premium upgrade adds the price difference, and sales scale with completed exams.
    """
    priced_lines = order_lines.where(
        F.col(facts.PRICE).isNotNull() & (F.col("is_glasses") == 1)
    )
    activity = union_by_name(
        salons.select("area"),
        filter_to_salons(facts.activity(visits, priced_lines, period), salons),
    )

    def mean_price(construction: str) -> Column:
        return safe_divide(
            from_cents(F.sum(F.col(construction) * F.col("cents"))), F.sum(construction)
        )

    markets = activity.groupBy("area").agg(
        *[F.sum(m).alias(m) for m in (*BASKET_MEASURES, *CONSTRUCTION_MEASURES)],
        (mean_price("premium_lines") - mean_price("standard_lines")).alias(
            "upgrade_price"
        ),
        mean("done").alias("done_rate"),
    )
    eligible_lines = F.col("premium_lines") + F.col("standard_lines")
    levers = [
        ("basket", facts.aov(), F.col("glasses").cast("double")),
        ("premium", facts.premium_share(), eligible_lines * F.col("upgrade_price")),
        (
            "completion",
            F.col("done_rate"),
            safe_divide(from_cents("glasses_cents"), "done_rate"),
        ),
    ]
    exploded_levers = explode_rows(
        {"lever": lever, "actual": actual, "stake": stake}
        for lever, actual, stake in levers
    )
    impact_window = Window.partitionBy("area").orderBy(
        F.desc_nulls_last("impact"), "lever"
    )
    return (
        markets.select("area", exploded_levers)
        .withColumn("target", F.max("actual").over(Window.partitionBy("lever")))
        .withColumn("impact", (F.col("target") - F.col("actual")) * F.col("stake"))
        .withColumn("priority", F.row_number().over(impact_window))
        .drop("stake")
    )
