"""Identity resolution between orders (raw phone number) and bookings (its MD5 hash only).

The booking system hashes numbers without normalising them, so each order's phone is matched in
three formats. No report output contains a raw phone number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import explode_with_total, explode_rows
from vergence.functions.numbers import growth, safe_divide, total
from vergence.functions.text import has_text, matches_fully
from vergence.model import codes, facts
from vergence.model.periods import REPORTING_PERIOD, Period
from vergence.operators.joins import join_lookup
from vergence.operators.totals import sum_by_key, union_by_name
from vergence.sources.orders_export import filter_domestic_orders, parse_order_revenue

COUNTRY_CODE = "48"
NATIONAL_DIGITS = 9
AS_GIVEN, NATIONAL, WITH_PLUS = 1, 2, 3


def _explode_phone_formats() -> Column:
    """Generate one row per candidate phone format, with the format code in ``spelling``."""
    return explode_rows(
        {"spelling": format_code} for format_code in (AS_GIVEN, NATIONAL, WITH_PLUS)
    )


def _has_country_code() -> Column:
    return matches_fully("phone", rf"{COUNTRY_CODE}\d{{{NATIONAL_DIGITS}}}")


def _hash_phone_to_client_id() -> Column:
    """Derive the client id by hashing ``phone`` in the format selected by ``spelling``."""
    phone = F.col("phone")
    national = F.when(
        _has_country_code(), F.right(phone, F.lit(NATIONAL_DIGITS))
    ).otherwise(phone)
    phone_variants = (phone, national, F.concat(F.lit(f"+{COUNTRY_CODE}"), national))
    return F.md5(F.elt("spelling", *phone_variants))


def _orders_with_phone(phone_orders: DataFrame) -> DataFrame:
    """Return domestic orders that have a phone, nulling ``order_year`` unless it is four digits."""
    year = F.when(matches_fully("order_year", r"\d{4}"), F.col("order_year"))
    return (
        filter_domestic_orders(phone_orders)
        .where(has_text("phone"))
        .withColumn("order_year", year)
    )


def _booking_clients(visits: DataFrame) -> DataFrame:
    return (
        facts.bookings(facts.domestic_visits(visits))
        .select("client_id")
        .dropna()
        .distinct()
    )


def _match_phones_to_bookings(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the distinct (``phone``, ``spelling``) variants in ``orders`` that match a booking.

    Phones are deduplicated before the join. Hashes are longer than phones and do not compress, so
    they are computed only in the join condition, which keeps them out of the shuffle.
    """
    is_distinct_format = (F.col("spelling") != NATIONAL) | _has_country_code()
    candidates = (
        orders.select("phone")
        .distinct()
        .select("phone", _explode_phone_formats())
        .where(is_distinct_format)
    )
    return candidates.join(
        _booking_clients(visits),
        _hash_phone_to_client_id() == F.col("client_id"),
        "left_semi",
    )


def phone_identity_match(phone_orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the booking client id of each matched order, using the first matching phone format."""
    orders = _orders_with_phone(phone_orders).where(has_text("order_number"))
    # Force a sort-merge join: Spark underestimates this unbounded side and would broadcast it.
    matched_phones = _match_phones_to_bookings(orders, visits).hint("merge")
    return (
        join_lookup(orders, matched_phones, "phone")
        .groupBy("order_number")
        .agg(
            F.min(
                F.struct("spelling", _hash_phone_to_client_id().alias("client_id"))
            ).alias("best")
        )
        .select("order_number", "best.client_id", "best.spelling")
    )


def booking_conversion(
    phone_orders: DataFrame, visits: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the booking-to-order match rate and matched clients' conversion rate per exam year.

    A client is matched if they ordered in any year, and converted if they ordered in the exam year.
    """
    candidates = _orders_with_phone(phone_orders).select("*", _explode_phone_formats())
    client_years = sum_by_key(
        facts.bookings(facts.domestic_visits(visits), period).withColumn(
            "year", F.year("day")
        ),
        candidates.select(
            F.col("order_year").cast("int").alias("year"),
            F.lit(1).alias("orders"),
            _hash_phone_to_client_id().alias("client_id"),
        ),
        by=["client_id", "year"],
        measures=["bookings", "orders"],
    )
    has_ordered = F.max("orders").over(Window.partitionBy("client_id")) > 0

    is_matched = F.col("is_matched")
    bookings = total("bookings")
    matched_bookings = total("bookings", where=is_matched)
    matched_clients = F.count_if(is_matched)
    converted_clients = F.count_if(F.col("orders") > 0)
    return (
        client_years.withColumn("is_matched", has_ordered)
        .where(F.col("bookings") > 0)
        .groupBy("year")
        .agg(
            bookings.alias("bookings"),
            matched_bookings.alias("matched_bookings"),
            safe_divide(matched_bookings, bookings).alias("match_rate"),
            matched_clients.alias("matched_clients"),
            converted_clients.alias("converted_clients"),
            safe_divide(converted_clients, matched_clients).alias("conversion"),
        )
    )


def exam_aov_uplift(phone_orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Compare average order value of buyers with and without a booking, per year and overall."""
    phone_years = (
        _orders_with_phone(phone_orders)
        .withColumn("revenue", parse_order_revenue())
        .groupBy("phone", "order_year")
        .agg(F.count("revenue").alias("orders"), F.sum("revenue").alias("revenue"))
        .where(F.col("orders") > 0)
    )
    matched_phones = _match_phones_to_bookings(_orders_with_phone(phone_orders), visits)
    phone_periods = (
        union_by_name(phone_years, matched_phones)
        .withColumn(
            "with_exam", F.count("spelling").over(Window.partitionBy("phone")) > 0
        )
        .withColumn("period", explode_with_total("order_year", codes.ALL))
        .dropna(subset="period")
    )
    total_row = phone_orders.sparkSession.range(1).select(
        F.lit(codes.ALL).alias("period")
    )
    with_exam = F.col("with_exam")
    without_exam = ~F.col("with_exam")
    return (
        union_by_name(phone_periods, total_row)
        .groupBy("period")
        .agg(
            total("orders", with_exam).alias("orders_with"),
            total("orders", without_exam).alias("orders_without"),
            safe_divide(total("revenue", with_exam), total("orders", with_exam)).alias(
                "aov_with"
            ),
            safe_divide(
                total("revenue", without_exam), total("orders", without_exam)
            ).alias("aov_without"),
        )
        .withColumn("uplift", growth("aov_with", "aov_without"))
    )
