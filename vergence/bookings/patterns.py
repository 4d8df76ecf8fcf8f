"""Booking patterns: channel mix, lead times, exam times and monthly trends."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import explode_rows
from vergence.functions.dates import month_index, parse_date, lag_by_period
from vergence.functions.numbers import growth, safe_divide, share
from vergence.model import facts
from vergence.model.network import (
    filter_to_salons,
    open_in_month,
    sum_by_salon_month,
    with_scopes,
)
from vergence.model.periods import REPORTING_PERIOD, Period, history
from vergence.operators.totals import sum_by_key

# Lead-time bucket labels mapped to their inclusive upper bounds in days.
LEAD_BUCKETS = {"0": 0, "1-3": 3, "4-7": 7, "8-14": 14, "15-30": 30}
LONGEST_LEAD_BUCKET = "31+"


def source_mix(
    visits: DataFrame, salons: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute each channel's share of bookings per month and per salon.

    ``dimension`` is either ``month`` or ``salon``, and ``member`` holds the month or salon code.
    """
    bookings = filter_to_salons(facts.bookings(visits, period), salons).fillna(
        {"source": "unknown"}
    )
    totals = sum_by_key(bookings, by=["pos", "month", "source"], measures=["bookings"])
    members = explode_rows(
        [
            {
                "dimension": "month",
                "member": F.substring(F.col("month").cast("string"), 1, 7),
            },
            {"dimension": "salon", "member": F.col("pos")},
        ]
    )
    mix = sum_by_key(
        totals.select("*", members),
        by=["dimension", "member", "source"],
        measures=["bookings"],
    )
    return mix.withColumn("share", share("bookings", "dimension", "member"))


def _lead_bucket() -> Column:
    bucket_cases = [
        F.when(F.col("lead") <= max_days, label)
        for label, max_days in LEAD_BUCKETS.items()
    ]
    return F.coalesce(*bucket_cases, F.lit(LONGEST_LEAD_BUCKET))


def lead_time_distribution(
    visits: DataFrame, salons: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute booking counts and cancellation rates per market and lead-time bucket.

    Lead time is whole days from registration to exam, so each market's exact median is computed
    from a histogram without sorting its bookings. Bookings registered after the exam are excluded.
    """
    histogram = sum_by_key(
        filter_to_salons(facts.bookings(visits, period), salons)
        .withColumn("lead", F.datediff("day", parse_date("registration_date")))
        .where(F.col("lead") >= 0),
        by=["area", "lead"],
        measures=["bookings", "canceled"],
    )
    market_window = Window.partitionBy("area")
    total_bookings = F.sum("bookings").over(market_window)
    cumulative_bookings = F.sum("bookings").over(market_window.orderBy("lead"))
    buckets = (
        histogram.withColumn("past_middle", 2 * cumulative_bookings - total_bookings)
        .groupBy("area", _lead_bucket().alias("bucket"))
        .agg(
            F.sum("bookings").alias("bookings"),
            F.sum("canceled").alias("canceled"),
            F.sum(F.col("lead") * F.col("bookings")).alias("lead_days"),
            F.min(F.when(F.col("past_middle") >= 0, F.col("lead"))).alias(
                "lower_middle"
            ),
            F.min(F.when(F.col("past_middle") > 0, F.col("lead"))).alias(
                "upper_middle"
            ),
        )
    )
    median = (
        F.min("lower_middle").over(market_window)
        + F.min("upper_middle").over(market_window)
    ) / 2
    return buckets.select(
        "area",
        "bucket",
        "bookings",
        share("bookings", "area").alias("share"),
        safe_divide("canceled", "bookings").alias("cancel_rate"),
        safe_divide(F.sum("lead_days").over(market_window), total_bookings).alias(
            "area_mean_days"
        ),
        median.alias("area_median_days"),
    )


def booking_time_profile(
    visits: DataFrame, salons: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count each salon's bookings by exam weekday (1 is Monday) and hour."""
    hour = F.hour(F.col("exam_datetime").cast("timestamp_ntz"))
    bookings = filter_to_salons(facts.bookings(visits, period), salons).withColumns(
        {"weekday": F.weekday("day") + 1, "hour": hour}
    )
    keys = ["pos", "weekday", "hour"]
    return sum_by_key(bookings, by=keys, measures=["bookings", "done"]).select(
        *keys,
        "bookings",
        share("bookings", "pos").alias("share"),
        safe_divide("done", "bookings").alias("done_rate"),
    )


def booking_trends(visits: DataFrame, salons: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly bookings with MoM growth, YoY growth and a seasonal index.

    Network and market series cover every month. Salon series cover only the months the salon was
    open, so pre-opening months are not mistaken for a drop in bookings.
    """
    period = history(as_of)
    salon_months = sum_by_salon_month(
        salons, period, facts.bookings(visits, period), ["bookings"]
    )
    scoped = with_scopes(salon_months).where(
        (F.col("level") != "salon") | open_in_month()
    )
    scope_keys = ["level", "scope"]
    series = sum_by_key(scoped, by=[*scope_keys, "month"], measures=["bookings"])

    def compute_growth(lag_months: int) -> Column:
        prior_bookings = lag_by_period(
            "bookings", lag_months, month_index("month"), *scope_keys
        )
        return growth("bookings", prior_bookings)

    overall_mean = F.avg("bookings").over(Window.partitionBy(*scope_keys))
    seasonal_mean = F.avg("bookings").over(
        Window.partitionBy(*scope_keys, F.month("month"))
    )
    return series.withColumns(
        {
            "mom": compute_growth(1),
            "yoy": compute_growth(12),
            "seasonal_index": safe_divide(seasonal_mean, overall_mean),
        }
    )
