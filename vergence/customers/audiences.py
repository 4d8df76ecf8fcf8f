"""Campaign audience segmentation and revenue opportunity estimates."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.functions.columns import explode_rows
from vergence.functions.numbers import from_cents, safe_divide, total
from vergence.model import codes, facts
from vergence.model.profiles import identified_profiles
from vergence.operators.totals import union_by_name

LAPSE_THRESHOLD_DAYS = 365

# The share of each audience that is expected to book when contacted.
RESPONSE_RATES = {"no_exam": 0.10, "winback": 0.08, "rebook": 0.30}


def _aggregate_client_histories(order_lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Aggregate purchases and bookings per client, with partial aggregation before the shuffle."""
    registered_at = F.col("registered_at")
    return (
        union_by_name(
            facts.purchases(order_lines).select("client_id", "lines", "cents", "day"),
            facts.client_bookings(visits).select(
                "client_id", registered_at, *facts.BOOKING_MEASURES
            ),
        )
        .groupBy("client_id")
        .agg(
            (F.count("lines") > 0).alias("has_bought"),
            (F.count("bookings") > 0).alias("has_booked"),
            F.sum("cents").alias("cents"),
            F.sum("done").alias("done"),
            F.max("day").alias("last_order"),
            F.max(registered_at).alias("last_booked"),
            F.max(F.when(F.col("canceled") == 1, registered_at)).alias("last_canceled"),
        )
    )


def _build_audience_conditions(as_of: date) -> dict[str, Column]:
    """Return each audience's membership predicate over the aggregated client history."""
    return {
        "no_exam": F.col("has_bought") & ~F.col("has_booked"),
        "winback": F.col("last_order") < as_of - timedelta(days=LAPSE_THRESHOLD_DAYS),
        "rebook": F.col("last_canceled") == F.col("last_booked"),
    }


def campaign_audiences(
    order_lines: DataFrame, visits: DataFrame, profiles: DataFrame, as_of: date
) -> DataFrame:
    """List buyers without an exam, lapsed buyers and clients whose latest booking was cancelled.

    Clients are identified by id only. ``sms_consent`` requires consent from every profile with
    that id, since everyone who shares the phone number would receive the message.
    """
    audience_rows = explode_rows(
        {"audience": audience, "is_member": condition}
        for audience, condition in _build_audience_conditions(as_of).items()
    )
    consents = (
        identified_profiles(profiles)
        .groupBy("client_id")
        .agg(
            F.bool_and(F.col("consent_marketing_sms").eqNullSafe(True)).alias("consent")
        )
    )
    is_rebook = F.col("audience") == "rebook"
    last_date = F.when(is_rebook, F.to_date("last_booked")).otherwise(
        F.col("last_order")
    )
    return (
        _aggregate_client_histories(order_lines, visits)
        .select("*", audience_rows)
        .where("is_member")
        .join(consents, "client_id", "left")
        .select(
            "audience",
            "client_id",
            last_date.alias("last_date"),
            F.col("consent").eqNullSafe(True).alias("sms_consent"),
        )
    )


def opportunity_sizing(
    order_lines: DataFrame,
    visits: DataFrame,
    as_of: date,
    response_rates: Mapping[str, float] = RESPONSE_RATES,
) -> DataFrame:
    """Estimate incremental bookings and revenue per audience and in total.

    A booking is valued at the revenue per completed exam of clients who have booked and purchased.
    """
    conditions = _build_audience_conditions(as_of)
    has_bought_and_booked = F.col("has_bought") & F.col("has_booked")
    revenue = from_cents(total("cents", has_bought_and_booked))
    audience_sizes = _aggregate_client_histories(order_lines, visits).agg(
        safe_divide(revenue, total("done", has_bought_and_booked)).alias(
            "revenue_per_done"
        ),
        *[
            F.count_if(conditions[audience]).alias(audience)
            for audience in response_rates
        ],
    )

    def build_row(
        label: str, rate: float | None, audiences: list[str]
    ) -> dict[str, object]:
        return {
            "audience": label,
            "clients": sum(F.col(name) for name in audiences),
            "response_rate": F.lit(rate).cast("double"),
            "extra_bookings": sum(
                F.col(name) * response_rates[name] for name in audiences
            ),
        }

    rows = [
        build_row(audience, rate, [audience])
        for audience, rate in response_rates.items()
    ]
    rows.append(build_row(codes.TOTAL, None, list(response_rates)))
    return audience_sizes.select(explode_rows(rows), "revenue_per_done").withColumn(
        "extra_revenue", F.col("extra_bookings") * F.col("revenue_per_done")
    )
