"""Booking report entry points that read source tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vergence.bookings import capacity, journeys, openings, patterns
from vergence.model.periods import DEFAULT_AS_OF, REPORTING_START, Period, next_days
from vergence.model.selection import NO_FILTERS, MONTH_FILTERS, Selection
from vergence.sources.tables import open_tables


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booking channel shares per month and per salon."""
    tables = open_tables(spark, data_dir)
    return patterns.source_mix(tables.visits, tables.salons)


def lead_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bookings and cancellation rates by lead time for each market."""
    tables = open_tables(spark, data_dir)
    return patterns.lead_time_distribution(tables.visits, tables.salons)


def booking_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each salon's bookings by weekday and hour."""
    tables = open_tables(spark, data_dir)
    return patterns.booking_time_profile(tables.visits, tables.salons)


def booking_trends(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report monthly bookings, growth and seasonality at network, market and salon level."""
    tables = open_tables(spark, data_dir)
    return patterns.booking_trends(tables.visits, tables.salons, as_of)


def cancellation_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cancellation with the client's next booking."""
    return journeys.cancellation_chain(open_tables(spark, data_dir).visits)


def cross_location_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report salon transitions between clients' consecutive completed exams."""
    tables = open_tables(spark, data_dir)
    return journeys.cross_location_moves(tables.visits, tables.salons)


def returning_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report client counts by number of completed exams."""
    return journeys.returning_clients(open_tables(spark, data_dir).visits)


def shared_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report client overlap for each pair of salons."""
    tables = open_tables(spark, data_dir)
    return journeys.shared_clients(tables.visits, tables.salons)


def opening_impact(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report cannibalisation and the market's net booking gain for each new salon."""
    tables = open_tables(spark, data_dir)
    return openings.opening_impact(tables.visits, tables.salons, as_of)


def salon_ramp(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the booking ramp-up of new salons relative to mature salons."""
    tables = open_tables(spark, data_dir)
    return openings.salon_ramp(tables.visits, tables.salons, as_of)


def capacity_utilisation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report monthly exam capacity utilisation and target attainment."""
    tables = open_tables(spark, data_dir)
    return capacity.capacity_utilisation(tables.visits, tables.salons, as_of)


def fill_rate(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Report fill rates and status bands for the next four weeks. Supports location filters only."""
    selection.refuse("customer_type", *MONTH_FILTERS)
    tables = selection.of(open_tables(spark, data_dir))
    return selection.covered(capacity.fill_rate(tables.visits, tables.salons, as_of))


def fill_rate_history(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Report fill rate history from yearly to daily grain. Rejects the customer type filter."""
    selection.refuse("customer_type")
    tables = selection.of(open_tables(spark, data_dir))
    period = selection.period(
        Period(REPORTING_START, next_days(as_of, capacity.HORIZON_DAYS).last)
    )
    return selection.covered(
        capacity.fill_rate_history(tables.visits, tables.salons, period)
    )


def slot_calendar(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report booked and free slots per salon and day for the next four weeks."""
    tables = open_tables(spark, data_dir)
    return capacity.slot_calendar(tables.visits, tables.salons, as_of)


def booking_velocity(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the daily rate of incoming bookings per market."""
    tables = open_tables(spark, data_dir)
    return capacity.booking_velocity(tables.visits, tables.salons, as_of)


def capacity_alerts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report markets with a low fill rate, a high fill rate or a drop in booking velocity."""
    tables = open_tables(spark, data_dir)
    return capacity.capacity_alerts(tables.visits, tables.salons, as_of)
