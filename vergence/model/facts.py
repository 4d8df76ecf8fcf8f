"""Booking and sale line fact tables with conformed column names.

Both facts have ``pos`` (the salon code), ``client_id`` (null if missing), ``day`` and ``month``,
so they can be unioned and aggregated together. Each also has row-level additive measures; Spark
prunes the ones that a query does not use before scanning.
Duplicate source rows are kept: an analysis that must ignore them deduplicates explicitly.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.functions.dates import truncate_to_month, parse_date, parse_timestamp
from vergence.functions.numbers import from_cents, safe_divide, to_cents
from vergence.functions.text import empty_to_null, has_text, null_safe_not_in
from vergence.model import codes
from vergence.model.periods import ALL_TIME, Period
from vergence.operators.totals import union_by_name

PRICE = "product_price_gross_in_pln"

BOOKING_MEASURES = ("bookings", "done", "canceled")
BASKET_MEASURES = ("glasses_cents", "glasses")
CONSTRUCTION_MEASURES = ("premium_lines", "standard_lines")
SALE_MEASURES = ("lines", "cents", *BASKET_MEASURES, *CONSTRUCTION_MEASURES)


def revenue() -> Column:
    """Convert aggregated ``cents`` to a revenue amount."""
    return from_cents("cents").alias("revenue")


def aov() -> Column:
    """Compute basket value (revenue per glasses line) from aggregated ``BASKET_MEASURES``."""
    return safe_divide(from_cents("glasses_cents"), "glasses")


def premium_share() -> Column:
    """Compute premium / (premium + standard) lines from aggregated ``CONSTRUCTION_MEASURES``."""
    return safe_divide(
        "premium_lines", F.col("premium_lines") + F.col("standard_lines")
    )


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 otherwise, for use as an additive count."""
    return F.when(condition, 1).otherwise(0)


def is_booked() -> Column:
    """True for a calendar slot that a client booked, false for a free or blocked one."""
    return ~has_text("slot_type")


def _with_dates(
    visits: DataFrame, date_col: str, parser: Callable[[str], Column], period: Period
) -> DataFrame:
    """Add ``day`` and ``month`` from a string column, keeping parseable rows within ``period``."""
    day = F.col(date_col).try_cast("date")
    valid_visits = visits.where(
        period.covers_text(date_col) & parser(date_col).isNotNull()
    )
    return valid_visits.withColumns({"day": day, "month": truncate_to_month(day)})


def slots(visits: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return calendar slots, booked or not, dated by exam date."""
    return _with_dates(visits, "exam_datetime", parse_timestamp, period)


def booked_slots(visits: DataFrame) -> DataFrame:
    """Return all booked slots with ``BOOKING_MEASURES``, including those with invalid dates."""
    status = F.col("status_post")
    return visits.where(is_booked()).withColumns(
        {
            "client_id": empty_to_null("client_id"),
            "bookings": F.lit(1),
            "done": indicator(status == codes.DONE),
            "canceled": indicator(status == codes.CANCELED),
        }
    )


def bookings(visits: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return bookings dated by exam date."""
    return slots(booked_slots(visits), period)


def registrations(visits: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return bookings dated by registration date."""
    return _with_dates(booked_slots(visits), "registration_date", parse_date, period)


def domestic_visits(visits: DataFrame) -> DataFrame:
    """Exclude visits to the foreign salon, keeping rows with no salon."""
    return visits.where(null_safe_not_in("pos", codes.FOREIGN_SALONS))


def client_bookings(visits: DataFrame) -> DataFrame:
    """Return domestic bookings of known clients, with ``registered_at`` (null if unparseable)."""
    client_visits = domestic_visits(visits).where(has_text("client_id"))
    return booked_slots(client_visits).withColumn(
        "registered_at", parse_timestamp("registration_datetime")
    )


def sale_lines(order_lines: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return order lines with ``SALE_MEASURES``, dated by order date. ``cents`` is the price."""
    is_glasses = F.col("is_glasses") == 1
    construction = F.col("product_construction")
    priced_lines = order_lines.where(period.covers("order_date")).withColumn(
        "cents", to_cents(PRICE)
    )
    return priced_lines.withColumns(
        {
            "pos": F.col("sale_team"),
            "client_id": empty_to_null("client_unique_id"),
            "day": F.col("order_date"),
            "month": truncate_to_month("order_date"),
            "lines": F.lit(1),
            "glasses": indicator(is_glasses),
            "glasses_cents": F.when(is_glasses, F.col("cents")),
            "premium_lines": indicator(is_glasses & (construction == codes.PREMIUM)),
            "standard_lines": indicator(is_glasses & (construction == codes.STANDARD)),
        }
    )


def glasses_lines(order_lines: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return the sale lines for glasses."""
    return sale_lines(order_lines.where(F.col("is_glasses") == 1), period)


def domestic_lines(order_lines: DataFrame) -> DataFrame:
    """Exclude order lines from foreign teams, keeping rows with no team."""
    return order_lines.where(null_safe_not_in("sale_team", codes.FOREIGN_TEAMS))


def purchases(order_lines: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return domestic sale lines of known clients."""
    return sale_lines(
        domestic_lines(order_lines).where(has_text("client_unique_id")), period
    )


def activity(visits: DataFrame, order_lines: DataFrame, period: Period) -> DataFrame:
    """Union bookings and sale lines; each row has nulls for the other fact's measures."""
    common_cols = ("pos", "client_id", "day", "month")
    return union_by_name(
        bookings(visits, period).select(*common_cols, *BOOKING_MEASURES),
        sale_lines(order_lines, period).select(
            *common_cols, "order_number", *SALE_MEASURES
        ),
    )
