"""Dashboard KPIs, from headline summaries down to daily metrics per salon."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import explode_with_total, explode_rows
from vergence.functions.numbers import growth, safe_divide, total
from vergence.model import codes, facts
from vergence.model.facts import (
    BASKET_MEASURES,
    BOOKING_MEASURES,
    CONSTRUCTION_MEASURES,
)
from vergence.model.network import filter_to_salons, salons_by_pos, with_scopes
from vergence.model.periods import GRAINS, REPORTING_PERIOD, Period
from vergence.model.profiles import with_bookings_by_type
from vergence.operators.distinct import preaggregate_distinct, distinct_count
from vergence.operators.totals import sum_by_key, union_by_name, explode_time_grains

RECENT_DAYS = 90

_BOOKING_COUNTS = (*BOOKING_MEASURES, "new_bookings", "returning_bookings")


def aggregate_salon_daily(
    visits: DataFrame,
    order_lines: DataFrame,
    profiles: DataFrame,
    salons: DataFrame,
    period: Period,
) -> DataFrame:
    """Sum all additive measures and count distinct ``orders`` per salon and day."""
    keys = ["pos", "day", "month"]
    bookings = facts.bookings(visits, period).select(
        "client_id", *keys, *BOOKING_MEASURES
    )
    activity = union_by_name(
        with_bookings_by_type(bookings, profiles, BOOKING_MEASURES),
        facts.sale_lines(order_lines, period).select(
            *keys, "order_number", *facts.SALE_MEASURES
        ),
    )
    sums = [
        total(measure).alias(measure)
        for measure in (*_BOOKING_COUNTS, *facts.SALE_MEASURES)
    ]
    order_count = F.count_distinct("order_number").alias("orders")
    return filter_to_salons(activity.groupBy(*keys).agg(*sums, order_count), salons)


def get_recent_period(as_of: date, lookback_days: int = RECENT_DAYS) -> Period:
    """Return an open-ended period starting ``lookback_days`` before ``as_of``."""
    return Period(as_of - timedelta(days=lookback_days))


def daily_activity(salon_daily: DataFrame) -> DataFrame:
    """Select the dashboard's booking and sales columns from ``aggregate_salon_daily`` output."""
    return salon_daily.select(
        "pos", "day", "area", *_BOOKING_COUNTS, facts.revenue(), "orders", "glasses"
    )


def drill_down(
    visits: DataFrame,
    order_lines: DataFrame,
    salons: DataFrame,
    period: Period = REPORTING_PERIOD,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Aggregate bookings and sales at every time grain for the network, each market and each salon.

    Facts are pre-aggregated by salon and day before being exploded across grains and levels. Ratios
    and distinct order counts are non-additive, so they are recomputed for every output row.
    """
    measures = ["bookings", "done", "cents", *BASKET_MEASURES]
    activity = facts.activity(visits, order_lines, period)
    salon_daily = preaggregate_distinct(
        activity, "order_number", ["pos", "day"], measures
    )
    keys = ["grain", "period_start", "level", "scope"]
    return (
        with_scopes(
            explode_time_grains(filter_to_salons(salon_daily, salons), "day", grains)
        )
        .groupBy(*keys)
        .agg(*[F.sum(m).alias(m) for m in measures], distinct_count().alias("orders"))
        .select(
            *keys,
            "bookings",
            "done",
            safe_divide("done", "bookings").alias("done_rate"),
            "orders",
            facts.revenue(),
            facts.aov().alias("aov"),
        )
    )


def kpi_summary(
    visits: DataFrame,
    order_lines: DataFrame,
    profiles: DataFrame,
    salons: DataFrame,
    periods: Mapping[str, Period],
) -> DataFrame:
    """Compute headline KPIs and year-over-year changes per scope, period and customer type.

    ``periods`` maps labels to ranges of whole months. Every combination gets a row, even with no
    activity, so the dashboard can look up any filter selection.
    """
    full_period = Period(
        min(period.year_earlier().first for period in periods.values()),
        max(period.last for period in periods.values()),
    )
    additive_measures = ["cents", "bookings", *BASKET_MEASURES, *CONSTRUCTION_MEASURES]
    measures = [*additive_measures, "new_bookings"]
    activity = facts.activity(visits, order_lines, full_period)
    client_activity = activity.select("client_id", "pos", "month", *additive_measures)
    customer_types = F.explode(F.lit([codes.NEW, codes.RETURNING]))
    monthly_totals = sum_by_key(
        salons_by_pos(salons)
        .select("*", full_period.each_month())
        .withColumn("customer_type", customer_types),
        with_bookings_by_type(
            filter_to_salons(client_activity, salons), profiles, additive_measures
        ),
        by=["pos", "area", "month", "customer_type"],
        measures=measures,
    )

    period_cols = explode_rows(
        {"period": label, "is_current": is_current, "covers": months.covers("month")}
        for label, period in periods.items()
        for is_current, months in ((True, period), (False, period.year_earlier()))
    )
    exploded_totals = (
        with_scopes(monthly_totals.select("*", period_cols).where("covers"))
        .withColumn("customer_type", explode_with_total("customer_type", codes.TOTAL))
        .where(F.col("customer_type") != codes.UNKNOWN)
    )
    keys = ["level", "scope", "period", "customer_type"]
    metrics = sum_by_key(
        exploded_totals, by=[*keys, "is_current"], measures=measures
    ).select(
        *keys,
        "is_current",
        facts.revenue(),
        "bookings",
        safe_divide("new_bookings", "bookings").alias("new_share"),
        facts.aov().alias("aov"),
        facts.premium_share().alias("premium_share"),
    )

    def prior_year_value(metric: str) -> Column:
        return F.lag(metric).over(Window.partitionBy(*keys).orderBy("is_current"))

    yoy_cols = {
        f"{m}_yoy": growth(m, prior_year_value(m))
        for m in ("revenue", "bookings", "aov")
    }
    yoy_cols["premium_change"] = F.col("premium_share") - prior_year_value(
        "premium_share"
    )
    return metrics.withColumns(yoy_cols).where("is_current").drop("is_current")
