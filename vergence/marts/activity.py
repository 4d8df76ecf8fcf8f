"""Salon activity marts: bookings, sales, footfall and product trends over time.

Rows with non-salon codes, such as the web shop, are retained with a null ``city``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.functions.dates import truncate_to_month
from vergence.functions.numbers import (
    decimal_divide,
    from_cents,
    safe_divide,
    round_scaled,
)
from vergence.functions.text import has_text
from vergence.marts.extracts import attributed_lines
from vergence.model import codes, facts
from vergence.model.network import with_salon
from vergence.model.periods import REPORTING_PERIOD, Period

BOOKING_SOURCES = ("website", "showroom", "helpline", "docplanner")

# Sales mart columns, mapped to the product attribute values they filter on.
OFFER_REVENUES = {
    "blue_block_revenue": "Blue Block",
    "relax_revenue": "Relax",
    "classic_revenue": "Classic",
    "sun_revenue": "Sun",
}
CATEGORY_REVENUES = {
    "zerowki_revenue": "Zerówki",
    "korekcja_revenue": "Korekcja",
    "progresywne_revenue": "Progresywne",
}
INDEX_COUNTS = {
    "index_15_count": ["1.5"],
    "index_16_count": ["1.6"],
    "index_premium_count": ["1.67", "1.74"],
}


def with_city(mart: DataFrame, salons: DataFrame, pos_alias: str = "pos") -> DataFrame:
    """Add the salon's ``city`` after ``pos`` and rename ``pos`` to ``pos_alias``."""
    other_cols = [name for name in mart.columns if name != "pos"]
    return with_salon(mart, salons, "city").select(
        F.col("pos").alias(pos_alias), "city", *other_cols
    )


def _rounded_mean(value_sum: Column, count: Column) -> Column:
    return F.round(decimal_divide(value_sum, count), 2).cast("double")


def events_monthly(
    visits: DataFrame, salons: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count bookings per salon and exam month by status and channel, with done and cancel rates."""
    statuses = (codes.DONE, codes.CANCELED, codes.ABSENT)
    counts = (
        facts.bookings(facts.domestic_visits(visits), period)
        .groupBy("pos", "month")
        .agg(
            F.count("*").alias("total"),
            *[
                F.count_if(F.col("status_post") == status).alias(status)
                for status in statuses
            ],
            *[
                F.count_if(F.col("source") == s).alias(f"source_{s}")
                for s in BOOKING_SOURCES
            ],
        )
    )
    rates = {
        "done_rate": round_scaled(safe_divide("done", "total"), 4),
        "cancel_rate": round_scaled(safe_divide("canceled", "total"), 4),
    }
    return with_city(counts.withColumns(rates), salons)


def _sales_measures() -> dict[str, Column]:
    """Return the sales aggregates that need no order number. Revenue is null if no lines match."""

    def sum_revenue_if(cents_col: str, condition: Column) -> Column:
        return from_cents(F.sum(F.when(condition, F.col(cents_col))))

    glasses_count = F.sum("glasses")
    glasses_revenue = from_cents(F.sum("glasses_cents"))
    avg_glasses_price = round_scaled(safe_divide(glasses_revenue, glasses_count), 2)
    return {
        "revenue_gross": from_cents(F.sum("cents")),
        "glasses_lines": glasses_count,
        "glasses_revenue": glasses_revenue,
        "avg_order_value": F.when(glasses_count == 0, 0.0).otherwise(avg_glasses_price),
        **{
            name: sum_revenue_if("glasses_cents", F.col("product_offer") == offer)
            for name, offer in OFFER_REVENUES.items()
        },
        **{
            name: sum_revenue_if("cents", F.col("product_category") == category)
            for name, category in CATEGORY_REVENUES.items()
        },
        "asfera_count": F.sum("premium_lines"),
        "sfera_count": F.sum("standard_lines"),
        "asfera_revenue": sum_revenue_if("cents", F.col("premium_lines") == 1),
        **{
            name: F.count_if(
                (F.col("is_glasses") == 1) & F.col("product_index").isin(indexes)
            )
            for name, indexes in INDEX_COUNTS.items()
        },
    }


def sales_monthly(
    order_lines: DataFrame, salons: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Aggregate orders, revenue and product breakdowns by sales team and month.

    Distinct orders are counted separately from the sums. A single aggregation would shuffle all
    the partial sums for every order, rather than just the order number.
    """
    grouped = facts.sale_lines(facts.domestic_lines(order_lines), period).groupBy(
        "pos", "month"
    )
    measures = _sales_measures()
    totals = grouped.agg(
        F.count("*").alias("order_lines"),
        *[expr.alias(name) for name, expr in measures.items()],
    )
    order_counts = grouped.agg(F.count_distinct("order_number")).toDF(
        "team", "period", "unique_orders"
    )
    join_condition = F.col("pos").eqNullSafe(F.col("team")) & (
        F.col("month") == F.col("period")
    )
    mart = totals.join(order_counts, join_condition).select(
        "pos", "month", "order_lines", "unique_orders", *measures
    )
    return with_city(mart, salons, "sale_team")


def traffic_monthly(footfall: DataFrame, salons: DataFrame) -> DataFrame:
    """Aggregate entries and passers-by per salon and month from all footfall counter readings."""
    mart = footfall.groupBy(
        F.col("team_name").alias("pos"), truncate_to_month("visit_date").alias("month")
    ).agg(
        F.sum("entries").alias("total_entries"),
        F.sum("passing").alias("total_passing"),
        _rounded_mean(F.sum("entries"), F.count("entries")).alias("avg_hourly_entries"),
    )
    return with_city(mart, salons, "team_name")


def product_trends(
    order_lines: DataFrame,
    salons: DataFrame,
    period: Period = REPORTING_PERIOD,
    min_lines: int = 3,
) -> DataFrame:
    """Aggregate line count, revenue and average price by salon, quarter and frame model.

    Groups with fewer than ``min_lines`` lines are excluded.
    """
    mart = (
        facts.glasses_lines(attributed_lines(order_lines), period)
        .where(has_text("product_name"))
        .groupBy("pos", F.trunc("day", "quarter").alias("quarter"), "product_name")
        .agg(
            F.count("*").alias("qty"),
            from_cents(F.sum("cents")).alias("revenue"),
            _rounded_mean(from_cents(F.sum("cents")), F.count("cents")).alias(
                "avg_price"
            ),
        )
        .where(F.col("qty") >= min_lines)
    )
    return with_city(mart, salons)
