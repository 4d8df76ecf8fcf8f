"""Row-level extracts of each source, filtered to domestic records and otherwise unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.model import codes, facts
from vergence.model.periods import Period, whole_years

FIRST_EVENT_YEAR = 2020
FIRST_SALE_YEAR = 2023
LAST_YEAR = 2026


def event_years(last_year: int) -> Period:
    """Return the period covered by the bookings extract."""
    return whole_years(FIRST_EVENT_YEAR, last_year)


def sale_years(last_year: int) -> Period:
    """Return the period covered by the sales extract."""
    return whole_years(FIRST_SALE_YEAR, last_year)


def attributed_visits(visits: DataFrame) -> DataFrame:
    """Return visits with a non-null, domestic salon code."""
    return visits.where(~F.col("pos").isin(*codes.FOREIGN_SALONS))


def attributed_lines(order_lines: DataFrame) -> DataFrame:
    """Return order lines with a non-null, domestic sales team."""
    return order_lines.where(~F.col("sale_team").isin(*codes.FOREIGN_TEAMS))


def customers_raw(profiles: DataFrame) -> DataFrame:
    """Return the profiles of new and returning customers."""
    return profiles.where(F.col("customer_type").isin(codes.NEW, codes.RETURNING))


def events_raw(visits: DataFrame, period: Period) -> DataFrame:
    """Return all states of domestic bookings with an exam in ``period``. Times remain strings."""
    booked_visits = attributed_visits(visits).where(facts.is_booked())
    return (
        facts.slots(booked_visits, period)
        .select(*visits.columns)
        .drop("slot_type", "updated_at")
    )


def sales_raw(order_lines: DataFrame, period: Period) -> DataFrame:
    """Return all domestic order lines in ``period``, including refunds."""
    return (
        attributed_lines(order_lines)
        .where(period.covers("order_date"))
        .drop("updated_at")
    )
