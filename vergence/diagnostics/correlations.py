"""Correlations and lead-lag relationships between each market's monthly time series.

These do not imply causation: ad platforms allocate spend to where demand already exists.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import explode_rows
from vergence.functions.dates import truncate_to_month
from vergence.functions.numbers import safe_divide
from vergence.functions.stats import correlation_p_value, pearson, slope
from vergence.model import ads, facts, searches
from vergence.model.network import (
    filter_to_salons,
    sum_by_market_month,
    monthly_capacity,
)
from vergence.model.periods import Period
from vergence.sources.tables import Tables

SIGNIFICANCE_LEVEL = 0.05
MIN_P_VALUE = 1e-6
MIN_POINTS = 3

# The (driver, outcome, lag in months) combinations to test.
LAGGED_EFFECTS = (
    ("social_impressions", "entries", 0),
    ("social_impressions", "entries", 1),
    ("social_impressions", "entries", 2),
    ("social_spend", "fill", 1),
    ("search_spend", "fill", 1),
)

# Relative tolerance below which squared residuals are floating-point noise from a perfect fit.
_EPSILON = 1e-24


def _lag_months(column: str, months: int = 1) -> Column:
    """Lag ``column`` by ``months`` within each market. Assumes no months are missing."""
    return F.lag(column, months).over(Window.partitionBy("area").orderBy("month"))


def metric_correlation(tables: Tables, period: Period) -> DataFrame:
    """Compute pairwise Pearson's r of bookings, cancellations, revenue and spend per market."""
    salons = tables.salons
    metrics = ["bookings", "canceled", "revenue", "spend"]
    series = sum_by_market_month(
        salons,
        period,
        filter_to_salons(
            facts.activity(tables.visits, tables.order_lines, period), salons
        ),
        ads.market_rows(tables.ad_reports, tables.places, salons, period),
        measures=["bookings", "canceled", "cents", "cost"],
    ).withColumns({"revenue": facts.revenue(), "spend": F.col("cost")})
    metric_pairs = explode_rows(
        {
            "metric_a": a,
            "metric_b": b,
            "x": F.col(a).cast("double"),
            "y": F.col(b).cast("double"),
        }
        for a, b in combinations(metrics, 2)
    )
    points = series.select("area", metric_pairs)
    return points.groupBy("area", "metric_a", "metric_b").agg(
        pearson("x", "y").alias("r")
    )


def _fit_linear_regressions(points: DataFrame) -> DataFrame:
    """Regress monthly ``y`` on ``x`` per market; return ``r``, ``slope`` and ``durbin_watson``."""
    window = Window.partitionBy("area")
    x = F.col("x")
    y = F.col("y")
    residual = F.col("residual")
    fitted = F.regr_intercept(y, x).over(window) + F.regr_slope(y, x).over(window) * x
    r, residual_ss = pearson(x, y), F.sum(residual**2)
    has_residuals = r.isNotNull() & (residual_ss > _EPSILON * F.sum(y**2))
    return (
        points.withColumn("residual", y - fitted)
        .withColumn("squared_step", (residual - _lag_months("residual")) ** 2)
        .groupBy("area")
        .agg(
            r.alias("r"),
            F.when(r.isNotNull(), slope(x, y)).alias("slope"),
            F.when(
                has_residuals, safe_divide(F.sum("squared_step"), residual_ss)
            ).alias("durbin_watson"),
        )
    )


def spend_booking_audit(
    tables: Tables, period: Period, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test per market whether changes in spend correlate with changes in bookings.

    Month-over-month differencing removes the trend that both series share. ``alpha`` is divided
    by the number of markets (Bonferroni correction). A Durbin-Watson statistic near 2 indicates
    that the residuals are not autocorrelated, which the p-value assumes.
    """
    salons = tables.salons
    series = sum_by_market_month(
        salons,
        period,
        filter_to_salons(facts.bookings(tables.visits, period), salons),
        ads.market_rows(tables.ad_reports, tables.places, salons, period),
        measures=["bookings", "cost"],
    )
    differences = series.select(
        "area",
        "month",
        (F.col("cost") - _lag_months("cost")).cast("double").alias("x"),
        (F.col("bookings") - _lag_months("bookings")).cast("double").alias("y"),
    ).dropna()

    n_differences = period.month_count - 1
    exact_p = correlation_p_value("r", degrees=n_differences - 2)
    p_value = F.when(exact_p < MIN_P_VALUE, MIN_P_VALUE).otherwise(exact_p)
    n_tests = F.count("*").over(Window.partitionBy())
    return _fit_linear_regressions(differences).select(
        "area",
        "r",
        p_value.alias("p_value"),
        (p_value < alpha / n_tests).eqNullSafe(True).alias("significant"),
        "slope",
        "durbin_watson",
    )


def brand_lead_correlation(tables: Tables, period: Period) -> DataFrame:
    """Correlate each market's brand searches with its bookings in the following month.

    ``expected_change`` is the change in bookings implied by the latest month's change in searches.
    """
    salons = tables.salons
    series = sum_by_market_month(
        salons,
        period,
        searches.brand_clicks(tables.search_queries, salons, period),
        filter_to_salons(facts.bookings(tables.visits, period), salons),
        measures=["brand_clicks", "bookings"],
    )
    latest_change = F.max_by(F.col("brand_clicks") - F.col("clicks_before"), "month")
    return (
        series.withColumn("clicks_before", _lag_months("brand_clicks"))
        .dropna()
        .groupBy("area")
        .agg(
            pearson("clicks_before", "bookings").alias("r"),
            slope("clicks_before", "bookings").alias("slope"),
            (slope("clicks_before", "bookings") * latest_change).alias(
                "expected_change"
            ),
        )
    )


def _advertising_and_outcomes(tables: Tables, period: Period) -> DataFrame:
    """Build each market's monthly series for ``LAGGED_EFFECTS``. Unknown outcomes are null."""
    salons = tables.salons
    drivers = {
        "social_impressions": F.when(ads.is_social(), F.col("impressions")),
        "social_spend": F.when(ads.is_social(), F.col("spend")),
        "search_spend": F.when(ads.is_search(), ads.search_cost()),
    }
    readings = tables.footfall.where(period.covers("visit_date")).select(
        F.col("team_name").alias("pos"),
        truncate_to_month("visit_date").alias("month"),
        "entries",
        facts.indicator(F.col("entries").isNotNull()).alias("readings"),
    )
    series = sum_by_market_month(
        salons,
        period,
        ads.market_rows(tables.ad_reports, tables.places, salons, period).withColumns(
            drivers
        ),
        filter_to_salons(readings, salons),
        filter_to_salons(facts.bookings(tables.visits, period), salons),
        monthly_capacity(salons, period),
        measures=[*drivers, "entries", "readings", "bookings", "capacity"],
    )
    observed_entries = F.when(F.col("readings") > 0, F.col("entries"))
    return series.withColumns(
        {"entries": observed_entries, "fill": safe_divide("bookings", "capacity")}
    )


def ad_lag_correlation(tables: Tables, period: Period) -> DataFrame:
    """Correlate advertising with footfall and calendar fill rate in the same and later months."""
    series = _advertising_and_outcomes(tables, period).withColumns(
        {
            f"{driver}_{lag}": _lag_months(driver, lag)
            for driver, _, lag in LAGGED_EFFECTS
        }
    )
    effect_rows = explode_rows(
        {
            "driver": driver,
            "outcome": outcome,
            "lag": lag,
            "x": F.col(f"{driver}_{lag}").cast("double"),
            "y": F.col(outcome).cast("double"),
        }
        for driver, outcome, lag in LAGGED_EFFECTS
    )
    is_complete = F.col("x").isNotNull() & F.col("y").isNotNull()
    x = F.when(is_complete, F.col("x"))
    y = F.when(is_complete, F.col("y"))
    n_points = F.count_if(is_complete)
    r = F.when(n_points >= MIN_POINTS, pearson(x, y))
    fitted_slope = F.when(r.isNotNull(), slope(x, y))
    return (
        series.select("area", effect_rows)
        .groupBy("area", "driver", "outcome", "lag")
        .agg(n_points.alias("points"), r.alias("r"), fitted_slope.alias("slope"))
    )
