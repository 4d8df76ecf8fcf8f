"""Customer demographic and geographic marts."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from vergence.functions.numbers import (
    decimal_divide,
    from_cents,
    mean,
    safe_divide,
    round_scaled,
    total,
)
from vergence.functions.text import has_text
from vergence.marts.activity import with_city
from vergence.marts.extracts import attributed_lines, attributed_visits
from vergence.model import codes, facts
from vergence.model.periods import REPORTING_PERIOD, Period
from vergence.model.profiles import (
    age_group,
    is_new,
    is_returning,
    weight_by_pairs,
    with_demographics,
    zip_prefix,
)

# Ages outside this range are data entry errors and are excluded from a city's average.
PLAUSIBLE_AGES = (10, 100)


def _mean_spend() -> Column:
    amount = F.col("orders_amount")
    return mean(F.when(amount > 0, amount)).alias("avg_order_value")


def _rounded_ratio(numerator: Column, denominator: Column) -> Column:
    return F.round(decimal_divide(numerator, denominator), 1).cast("double")


def customers_city(profiles: DataFrame) -> DataFrame:
    """Summarize customer type, spend, sex, age and marketing consent by unnormalized home city."""
    customer_count = F.count("*")
    female_count, male_count = (
        F.count_if(F.col("sex") == sex) for sex in (codes.FEMALE, codes.MALE)
    )
    valid_age = F.when(F.col("age").between(*PLAUSIBLE_AGES), F.col("age")).cast(
        "decimal(8,5)"
    )
    email_opt_ins = F.count_if("consent_marketing_email")
    sms_opt_ins = F.count_if("consent_marketing_sms")
    return (
        profiles.where(has_text("city"))
        .groupBy("city")
        .agg(
            customer_count.alias("total_customers"),
            F.count_if(is_new()).alias("new_customers"),
            F.count_if(is_returning()).alias("returning_customers"),
            _mean_spend(),
            _rounded_ratio(100 * female_count, female_count + male_count).alias(
                "female_pct"
            ),
            _rounded_ratio(100 * male_count, female_count + male_count).alias(
                "male_pct"
            ),
            _rounded_ratio(F.sum(valid_age), F.count(valid_age)).alias("avg_age"),
            _rounded_ratio(100 * email_opt_ins, customer_count).alias(
                "consent_email_pct"
            ),
            _rounded_ratio(100 * sms_opt_ins, customer_count).alias("consent_sms_pct"),
        )
    )


def geo_coverage(profiles: DataFrame, min_customers: int = 5) -> DataFrame:
    """Aggregate total and returning customers and average spend by postal prefix and home city.

    Groups with fewer than ``min_customers`` customers are excluded.
    """
    return (
        profiles.where(has_text("zip") & has_text("city"))
        .groupBy(zip_prefix(), "city")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(is_returning()).alias("returning_customers"),
            _mean_spend(),
        )
        .where(F.col("customers") >= min_customers)
    )


def _group_by_salon_year_and_profile(df: DataFrame, profiles: DataFrame) -> GroupedData:
    enriched = with_demographics(df, profiles, age_group=age_group(), sex=F.col("sex"))
    return enriched.groupBy("pos", F.year("day").alias("year"), "age_group", "sex")


def demographics_temporal(
    visits: DataFrame,
    profiles: DataFrame,
    salons: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Count bookings and completed exams by salon, year, age band and sex.

    ``bookings`` counts distinct events while ``done`` counts every joined visit-profile pair,
    so duplicates in the sources can make ``done`` exceed ``bookings``.
    """
    bookings = facts.bookings(attributed_visits(visits), period)
    mart = _group_by_salon_year_and_profile(bookings, profiles).agg(
        F.count_distinct("event_id").alias("bookings"),
        F.sum(weight_by_pairs("done")).alias("done"),
    )
    return with_city(mart, salons)


def sales_demographics(
    order_lines: DataFrame,
    profiles: DataFrame,
    salons: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Aggregate glasses orders, average line price and revenue by salon, year, age band and sex."""
    lines = facts.glasses_lines(attributed_lines(order_lines), period)
    revenue = from_cents(total(weight_by_pairs("cents")))
    priced_line_count = total("pairs", where=F.col("cents").isNotNull())
    mart = _group_by_salon_year_and_profile(lines, profiles).agg(
        F.count_distinct("order_number").alias("orders"),
        round_scaled(safe_divide(revenue, priced_line_count), 2).alias("avg_price"),
        revenue.alias("total_revenue"),
    )
    return with_city(mart, salons)
