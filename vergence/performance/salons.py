"""Performance reports for individual salons and store formats."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.functions.numbers import from_cents, is_finite, safe_divide, total
from vergence.model import ads, facts
from vergence.model.facts import BASKET_MEASURES, BOOKING_MEASURES
from vergence.model.network import (
    filter_to_salons,
    salons_by_pos,
    open_in_month,
    sum_by_market,
    sum_by_salon_month,
)
from vergence.model.periods import REPORTING_PERIOD, Period, history, last_months
from vergence.operators.totals import sum_by_key, union_by_name
from vergence.sources.tables import Tables


def salon_summary(
    visits: DataFrame, order_lines: DataFrame, salons: DataFrame, as_of: date
) -> DataFrame:
    """Return overall booking KPIs and trailing 12-month totals per salon, even if closed or idle."""
    last_12m = last_months(as_of)
    activity = union_by_name(
        salons_by_pos(salons).select("pos"),
        facts.bookings(visits, REPORTING_PERIOD).select(
            "pos", "client_id", "day", *BOOKING_MEASURES
        ),
        facts.sale_lines(order_lines, last_12m).select("pos", "cents"),
    )
    bookings = total("bookings")
    metrics = {
        "bookings": bookings,
        "clients": F.count_distinct("client_id"),
        "done_rate": safe_divide(total("done"), bookings),
        "cancel_rate": safe_divide(total("canceled"), bookings),
        "bookings_last_12m": total("bookings", where=last_12m.covers("day")),
        "revenue_last_12m": from_cents(total("cents")),
    }
    summary = activity.groupBy("pos").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    return filter_to_salons(summary, salons, "location_type").select(
        F.col("pos").alias("pos_code"), "area", "location_type", *metrics
    )


def format_comparison(
    visits: DataFrame, order_lines: DataFrame, salons: DataFrame, as_of: date
) -> DataFrame:
    """Compare mall and street stores by month. Rows with a null ``month`` cover all months."""
    measures = ["bookings", "cents", *BASKET_MEASURES]
    activity = facts.activity(visits, order_lines, history(as_of))
    monthly_totals = sum_by_key(activity, by=["pos", "month"], measures=measures)
    return (
        filter_to_salons(monthly_totals, salons, "location_type")
        .groupingSets(
            [["location_type", "month"], ["location_type"]], "location_type", "month"
        )
        .agg(
            F.count_distinct("pos").alias("active_salons"),
            *[F.sum(measure).alias(measure) for measure in measures],
        )
        .select(
            "location_type",
            "month",
            "active_salons",
            "bookings",
            facts.revenue(),
            facts.aov().alias("aov"),
            safe_divide(facts.revenue(), "active_salons").alias("revenue_per_salon"),
        )
    )


def revenue_per_m2(
    visits: DataFrame,
    order_lines: DataFrame,
    salons: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Return monthly glasses revenue and bookings per m2 of sales floor, excluding back rooms."""
    return floor_productivity(facts.activity(visits, order_lines, period), salons)


def floor_productivity(activity: DataFrame, salons: DataFrame) -> DataFrame:
    """Compute ``revenue_per_m2`` from raw or pre-aggregated bookings and sales."""
    monthly_totals = sum_by_key(
        activity, by=["pos", "month"], measures=["bookings", "glasses_cents"]
    )
    return filter_to_salons(monthly_totals, salons, "m2_sala").select(
        F.col("pos").alias("pos_code"),
        "month",
        "bookings",
        from_cents("glasses_cents").alias("glasses_revenue"),
        safe_divide(from_cents("glasses_cents"), "m2_sala").alias("revenue_per_m2"),
        safe_divide("bookings", "m2_sala").alias("bookings_per_m2"),
    )


def market_floor_efficiency(tables: Tables, period: Period) -> DataFrame:
    """Return each market's glasses revenue and bookings per m2 per month, and its ad spend.

    Only open months of salons with a known floor area are included, to avoid inflating the ratios.
    """
    salons = tables.salons
    measures = ["bookings", "glasses_cents"]
    floor_area = F.col("m2_sala")
    activity = facts.activity(tables.visits, tables.order_lines, period)
    monthly_totals = sum_by_salon_month(salons, period, activity, measures)
    valid_months = monthly_totals.where(
        open_in_month() & is_finite(floor_area) & (floor_area > 0)
    )
    spend = ads.market_rows(tables.ad_reports, tables.places, salons, period)
    return sum_by_market(
        salons, valid_months, spend, measures=[*measures, "m2_sala", "cost"]
    ).select(
        "area",
        floor_area.alias("m2_months"),
        "bookings",
        from_cents("glasses_cents").alias("glasses_revenue"),
        safe_divide(from_cents("glasses_cents"), floor_area).alias("revenue_per_m2"),
        safe_divide("bookings", floor_area).alias("bookings_per_m2"),
        F.col("cost").cast("double").alias("spend"),
    )
