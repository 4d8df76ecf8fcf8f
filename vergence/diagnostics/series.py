"""Anomaly detection, dip diagnosis and forecasting for monthly time series."""

import operator
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import explode_with_total, explode_rows
from vergence.functions.dates import month_index, truncate_to_month
from vergence.functions.numbers import growth, safe_divide, total
from vergence.functions.stats import Z_SCORE_THRESHOLD, z_score
from vergence.model import ads, codes, facts
from vergence.model.network import (
    filter_to_salons,
    sum_by_market_month,
    open_all_month,
    sum_by_salon_month,
)
from vergence.model.periods import Period, month_start, whole_months
from vergence.operators.totals import sum_by_key, union_by_name
from vergence.session import checkpointed
from vergence.sources.tables import Tables

# Comparison months, as offsets from the dip month.
COMPARISON_MONTH_OFFSETS = {
    "dip": 0,
    "month_before": -1,
    "month_after": 1,
    "year_before": -12,
    "two_years_before": -24,
}


def time_anomalies(
    visits: DataFrame,
    order_lines: DataFrame,
    salons: DataFrame,
    period: Period,
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Flag outliers in each salon's monthly bookings and revenue by z-score against its history.

    Months in which the salon opened or closed are excluded, as they would always look anomalous.
    """
    activity = facts.activity(visits, order_lines, period)
    monthly_totals = sum_by_salon_month(salons, period, activity, ["bookings", "cents"])
    metric_rows = explode_rows(
        {"metric": metric, "month": F.col("month"), "value": value.cast("double")}
        for metric, value in (
            ("bookings", F.col("bookings")),
            ("revenue", facts.revenue()),
        )
    )
    return (
        monthly_totals.where(open_all_month())
        .select(F.col("pos").alias("pos_code"), metric_rows)
        .withColumn("z", z_score("value", "pos_code", "metric"))
        .withColumn("anomaly", (F.abs("z") > threshold).eqNullSafe(True))
    )


def booking_forecast(
    visits: DataFrame, salons: DataFrame, period: Period, horizon: int = 12
) -> DataFrame:
    """Forecast bookings per market and for ``ALL`` in the ``horizon`` months after ``period``.

    The forecast is the least-squares trend over ``period`` plus the mean residual for the same
    calendar month. It does not account for salon openings or closures.
    """
    extended_period = whole_months(period.first, month_start(period.last, horizon))
    bookings = filter_to_salons(facts.bookings(visits, period), salons)
    market_bookings = sum_by_market_month(
        salons, extended_period, bookings, measures=["bookings"]
    )
    with_total = market_bookings.withColumn(
        "area", explode_with_total("area", codes.ALL)
    )
    series = sum_by_key(with_total, by=["area", "month"], measures=["bookings"])

    is_historical = period.covers("month")
    market_window = Window.partitionBy("area")
    observed = F.when(is_historical, F.col("bookings"))
    time_index = month_index("month") - month_index(F.lit(period.first))
    trend = (
        F.regr_intercept(observed, time_index).over(market_window)
        + F.regr_slope(observed, time_index).over(market_window) * time_index
    )
    seasonal_window = Window.partitionBy("area", F.month("month"))
    return (
        series.withColumn("trend", trend)
        .withColumn("seasonal", F.avg(observed - F.col("trend")).over(seasonal_window))
        .withColumn("forecast", F.col("trend") + F.col("seasonal"))
        .where(~is_historical)
        .drop("bookings")
    )


def _build_dimension_amounts(tables: Tables, months: Sequence[Period]) -> DataFrame:
    """Unpivot the facts into rows that sum to the monthly ``amount`` per dimension member."""

    def in_months(covers: Callable[[Period, str], Column], column: str) -> Column:
        return reduce(operator.or_, [covers(month, column) for month in months])

    def unpivot_dimensions(amount_col: str, **dimension_cols: str) -> Column:
        return explode_rows(
            {
                "dimension": name,
                "member": F.col(column).cast("string"),
                "amount": F.col(amount_col),
            }
            for name, column in dimension_cols.items()
        )

    visits = tables.visits.where(in_months(Period.covers_text, "exam_datetime"))
    reports = tables.ad_reports.where(in_months(Period.covers, "report_date"))
    bookings = filter_to_salons(facts.bookings(visits), tables.salons).select(
        "month",
        unpivot_dimensions(
            "bookings", salon="pos", source="source", status="status_post"
        ),
    )
    campaigns = ads.campaign_rows(reports).select(
        "month",
        "impressions",
        unpivot_dimensions("cost", campaign="campaign_id", cpm="platform"),
    )
    sessions = tables.site_traffic.where(
        in_months(Period.covers, "traffic_date")
    ).select(
        truncate_to_month("traffic_date").alias("month"),
        unpivot_dimensions("sessions", channel="channel"),
    )
    return union_by_name(bookings, campaigns, sessions).fillna({"member": "unknown"})


def dip_diagnosis(tables: Tables, dip_month: date) -> DataFrame:
    """Compare a dip month with adjacent months and prior years for each dimension member.

    Bookings are broken down by salon, source and status, advertising by campaign and by cost per
    thousand impressions (CPM), and web sessions by channel. ``change_share`` is a member's share
    of the total change in its dimension.
    """
    months = {
        name: month_start(dip_month, offset)
        for name, offset in COMPARISON_MONTH_OFFSETS.items()
    }
    is_cpm = F.col("dimension") == "cpm"

    def sum_month(month: str, measure: str = "amount") -> Column:
        return total(measure, F.col("month") == months[month])

    def compute_metric(month: str) -> Column:
        cpm = safe_divide(sum_month(month), sum_month(month, "impressions")) * 1000
        return (
            F.when(is_cpm, cpm).otherwise(sum_month(month).cast("double")).alias(month)
        )

    # Use decimals so that changes which cancel out give a null share, not floating-point noise.
    delta = (sum_month("dip") - sum_month("month_before")) + (
        sum_month("dip") - sum_month("month_after")
    )
    amounts = _build_dimension_amounts(
        tables, [whole_months(month, month) for month in months.values()]
    )
    member_metrics = checkpointed(
        amounts.groupBy("dimension", "member").agg(
            *map(compute_metric, months), delta.alias("shift")
        )
    )
    # Campaign cardinality is unbounded, so look up the six totals instead of using a window.
    dimension_totals = member_metrics.groupBy("dimension").agg(
        F.sum("shift").alias("shift")
    )
    totals_map = dimension_totals.agg(
        F.map_from_entries(F.collect_list(F.struct("*")))
    ).scalar()
    return member_metrics.withColumns(
        {
            "change": F.col("dip") - (F.col("month_before") + F.col("month_after")) / 2,
            "change_share": F.when(
                ~is_cpm, safe_divide("shift", totals_map[F.col("dimension")])
            ),
            "yoy": growth("dip", "year_before"),
        }
    ).drop("shift")
