"""Retention metrics: new vs. returning customers, repeat purchases and order frequency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.numbers import safe_divide, share
from vergence.functions.text import has_text
from vergence.model import facts
from vergence.model.network import filter_to_salons, with_salon
from vergence.model.periods import REPORTING_PERIOD, Period
from vergence.model.profiles import with_customer_type
from vergence.operators.totals import sum_by_key


def new_vs_returning(
    visits: DataFrame,
    order_lines: DataFrame,
    profiles: DataFrame,
    salons: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Aggregate monthly bookings, revenue and average order value by market and customer type.

    Profiles keep no history, so the current customer type is also applied to past months.
    """
    activity = filter_to_salons(facts.activity(visits, order_lines, period), salons)
    keys = ["area", "month", "customer_type"]
    measures = ["bookings", "cents", *facts.BASKET_MEASURES]
    client_activity = activity.select("client_id", "area", "month", *measures)
    enriched_activity = with_customer_type(client_activity, profiles, measures)
    return sum_by_key(enriched_activity, by=keys, measures=measures).select(
        *keys,
        "bookings",
        facts.revenue(),
        facts.aov().alias("aov"),
        share("bookings", "area", "month").alias("booking_share"),
        share("cents", "area", "month").alias("revenue_share"),
    )


def repeat_conversion(order_lines: DataFrame, salons: DataFrame) -> DataFrame:
    """Compute repeat purchase rate and mean days to repeat by market and year of first purchase.

    Refunds and free items are excluded. Lines are first deduplicated by client, day and market,
    which caps each window partition at one row per day and market, even for the skewed walk-in id.
    """
    paid_lines = (
        facts.purchases(order_lines).where(F.col(facts.PRICE) > 0).dropna(subset="day")
    )
    purchase_days = (
        with_salon(paid_lines, salons, "area")
        .select("client_id", "day", "area")
        .distinct()
    )
    day, first_day = F.col("day"), F.col("first_day")
    clients = (
        purchase_days.withColumn(
            "first_day", F.min(day).over(Window.partitionBy("client_id"))
        )
        .groupBy("client_id", "first_day")
        .agg(
            F.min(F.when(day == first_day, F.col("area"))).alias("area"),
            F.datediff(F.min(F.when(day > first_day, day)), first_day).alias("wait"),
        )
    )
    return clients.groupBy("area", F.year(first_day).alias("cohort_year")).agg(
        F.count("*").alias("clients"),
        F.count("wait").alias("repeat_clients"),
        safe_divide(F.count("wait"), F.count("*")).alias("repeat_rate"),
        F.avg("wait").alias("mean_days_to_repeat"),
    )


def order_frequency_distribution(profiles: DataFrame) -> DataFrame:
    """Count customers per home city, bucketed by orders per year rounded down.

    Missing and non-finite frequencies fall into the null bucket.
    """
    frequency = F.col("orders_frequency")
    # Spark sorts NaN above infinity, so a single comparison excludes both.
    bucket = F.when(F.abs(frequency) < float("inf"), F.floor(frequency))
    return (
        profiles.where(has_text("city"))
        .groupBy("city", bucket.alias("bucket"))
        .agg(F.count("*").alias("customers"))
        .withColumn("share", share("customers", "city"))
    )
