"""Exam capacity metrics: historical and upcoming fill rates, booking velocity and alerts."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import explode_with_total, explode_rows
from vergence.functions.numbers import growth, safe_divide
from vergence.functions.text import null_safe_not_in
from vergence.model import codes, facts
from vergence.model.network import (
    EXAMS_PER_DAY,
    EXAMS_PER_MONTH,
    filter_to_salons,
    open_days,
    open_in_month,
    open_on_any_day,
    sum_by_salon_month,
    with_scopes,
)
from vergence.model.periods import (
    GRAINS,
    REPORTING_START,
    Period,
    history,
    last_days,
    next_days,
)
from vergence.operators.totals import sum_by_key, explode_time_grains

TARGET_UTILISATION = 0.6
HORIZON_DAYS = 28
TRAILING_DAYS = (7, 14, 30)
CALENDAR_SOURCES = ("website", "showroom", "helpline")

# Inclusive fill rate bounds for the yellow band; lower is red, higher is green.
YELLOW_BAND = (0.4, 0.6)

_SUNDAY = 6
_DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class AlertThresholds:
    """Market alert thresholds for low fill rate, high fill rate and a drop in booking velocity."""

    low_fill: float = 0.4
    high_fill: float = 0.8
    velocity_drop: float = 0.2


def capacity_utilisation(
    visits: DataFrame, salons: DataFrame, as_of: date
) -> DataFrame:
    """Compute capacity utilisation and target attainment for each month a salon was open.

    Rows with a null ``pos_code`` hold the monthly total across open salons.
    """
    period = history(as_of)
    salon_months = sum_by_salon_month(
        salons, period, facts.bookings(visits, period), ["bookings"]
    )
    with_network = salon_months.where(open_in_month()).withColumns(
        {"pos_code": explode_with_total("pos"), "capacity": F.lit(EXAMS_PER_MONTH)}
    )
    totals = sum_by_key(
        with_network, by=["pos_code", "month"], measures=["bookings", "capacity"]
    )
    return totals.withColumns(
        {
            "utilisation": safe_divide("bookings", "capacity"),
            "target_attainment": safe_divide(
                "bookings", F.col("capacity") * TARGET_UTILISATION
            ),
        }
    )


def _build_outlook_parts(
    bookings: DataFrame, salons: DataFrame, period: Period
) -> list[DataFrame]:
    """Return unaggregated ``capacity`` and ``planned`` exam rows. Sundays have no capacity."""
    working_days = open_days(salons, period).where(F.weekday("day") != _SUNDAY)
    return [
        working_days.withColumn("capacity", F.lit(EXAMS_PER_DAY)),
        bookings.withColumn("planned", F.col("bookings") - F.col("canceled")),
    ]


def salon_outlook(bookings: DataFrame, salons: DataFrame, horizon: Period) -> DataFrame:
    """Sum ``planned`` exams and ``capacity`` per open salon, given the bookings in ``horizon``."""
    outlook = _build_outlook_parts(bookings, salons, horizon)
    per_salon = sum_by_key(*outlook, by=["pos"], measures=["planned", "capacity"])
    return filter_to_salons(per_salon.where(F.col("capacity") > 0), salons)


def fill_rate(
    visits: DataFrame, salons: DataFrame, as_of: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Divide uncancelled bookings by capacity for the next ``days``, per open salon and market."""
    horizon = next_days(as_of, days)
    return fill_rate_bands(
        salon_outlook(facts.bookings(visits, horizon), salons, horizon)
    )


def fill_rate_bands(outlook: DataFrame) -> DataFrame:
    """Compute the fill rate and status band per salon and market from ``salon_outlook`` output."""
    scoped = with_scopes(outlook).where(F.col("level") != "network")
    fill_ratio, (low, high) = safe_divide("planned", "capacity"), YELLOW_BAND
    band = (
        F.when(fill_ratio < low, "red")
        .when(fill_ratio <= high, "yellow")
        .otherwise("green")
    )
    totals = sum_by_key(scoped, by=["level", "scope"], measures=["planned", "capacity"])
    return totals.withColumns({"fill_rate": fill_ratio, "band": band})


def fill_rate_history(
    visits: DataFrame, salons: DataFrame, period: Period
) -> DataFrame:
    """Divide uncancelled bookings by capacity at every time grain and level within ``period``."""
    measures = ["planned", "capacity"]
    keys = ["grain", "period_start", "level", "scope"]
    outlook = _build_outlook_parts(facts.bookings(visits, period), salons, period)
    daily = sum_by_key(*outlook, by=["pos", "day"], measures=measures)
    active = filter_to_salons(daily.where(F.greatest(*measures) > 0), salons)
    totals = sum_by_key(
        with_scopes(explode_time_grains(active, "day", GRAINS)),
        by=keys,
        measures=measures,
    )
    return totals.withColumn("fill_rate", safe_divide(*measures)).withColumnRenamed(
        "planned", "booked"
    )


def slot_calendar(
    visits: DataFrame, salons: DataFrame, as_of: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Count booked, cancelled, empty and blocked slots for each upcoming day a salon is open."""
    horizon = next_days(as_of, days)
    is_canceled = F.col("status_post").eqNullSafe(codes.CANCELED)
    is_active_booking = facts.is_booked() & ~is_canceled
    is_empty = F.col("slot_type") == "empty"
    conditions = {
        "booked": is_active_booking,
        "canceled": facts.is_booked() & is_canceled,
        "empty_slots": is_empty,
        "blocked_slots": ~facts.is_booked() & ~is_empty,
        **{
            source: is_active_booking & (F.col("source") == source)
            for source in CALENDAR_SOURCES
        },
        "other_source": is_active_booking
        & null_safe_not_in("source", CALENDAR_SOURCES),
    }
    slots = (
        filter_to_salons(
            facts.slots(visits, horizon), salons, "opened_date", "closed_date"
        )
        .where(open_on_any_day("day", "day"))
        .withColumns(
            {name: facts.indicator(condition) for name, condition in conditions.items()}
        )
    )
    calendar = sum_by_key(
        open_days(salons, horizon), slots, by=["pos", "day"], measures=list(conditions)
    )
    return calendar.withColumnRenamed("pos", "pos_code")


def booking_velocity(visits: DataFrame, salons: DataFrame, as_of: date) -> DataFrame:
    """Count bookings registered per market and day, with rolling sums and week-over-week change."""
    lookback = timedelta(days=max(*TRAILING_DAYS, 2 * _DAYS_PER_WEEK))
    period = Period(REPORTING_START - lookback, as_of)
    daily = sum_by_key(
        salons.select("area", period.each_day()),
        filter_to_salons(facts.registrations(visits, period), salons),
        by=["area", "day"],
        measures=["bookings"],
    ).withColumnRenamed("bookings", "registered")

    def rolling_sum(days: int, end_offset: int = 0) -> Column:
        window = (
            Window.partitionBy("area")
            .orderBy("day")
            .rowsBetween(end_offset - days + 1, end_offset)
        )
        return F.sum("registered").over(window)

    return daily.withColumns(
        {
            **{f"last_{days}": rolling_sum(days) for days in TRAILING_DAYS},
            "wow_change": growth(
                rolling_sum(_DAYS_PER_WEEK),
                rolling_sum(_DAYS_PER_WEEK, end_offset=-_DAYS_PER_WEEK),
            ),
        }
    ).where(F.col("day") >= REPORTING_START)


def capacity_alerts(
    visits: DataFrame,
    salons: DataFrame,
    as_of: date,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Return one row per market and triggered alert, excluding salons with no upcoming capacity."""
    is_recent = last_days(as_of, _DAYS_PER_WEEK).covers("day")
    registrations = facts.registrations(
        visits, last_days(as_of, 2 * _DAYS_PER_WEEK)
    ).withColumns(
        {
            "this_week": facts.indicator(is_recent),
            "last_week": facts.indicator(~is_recent),
        }
    )
    measures = ["planned", "capacity", "this_week", "last_week"]
    horizon = next_days(as_of, HORIZON_DAYS)
    outlook = _build_outlook_parts(facts.bookings(visits, horizon), salons, horizon)
    per_salon = sum_by_key(*outlook, registrations, by=["pos"], measures=measures)
    markets = sum_by_key(
        filter_to_salons(per_salon.where(F.col("capacity") > 0), salons),
        by=["area"],
        measures=measures,
    )

    fill_ratio = safe_divide("planned", "capacity")
    velocity_ratio = safe_divide("this_week", "last_week")
    alerts = explode_rows(
        [
            {
                "alert": "low_fill",
                "value": fill_ratio,
                "holds": fill_ratio < thresholds.low_fill,
            },
            {
                "alert": "high_fill",
                "value": fill_ratio,
                "holds": fill_ratio > thresholds.high_fill,
            },
            {
                "alert": "velocity_drop",
                "value": velocity_ratio - 1,
                "holds": velocity_ratio < 1 - thresholds.velocity_drop,
            },
        ]
    )
    empty_slots = F.when(
        F.col("alert") == "low_fill", F.col("capacity") - F.col("planned")
    )
    triggered = markets.select("*", alerts).where("holds")
    return triggered.select("area", "alert", "value", empty_slots.alias("empty_slots"))
