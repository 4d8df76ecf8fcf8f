"""Booking acquisition costs by market.

Cost per acquisition (CPA) is spend divided by all bookings rather than by platform-attributed
conversions, because there is no join key between clicks and clients.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.functions.columns import explode_rows
from vergence.functions.numbers import (
    from_cents,
    null_to_zero,
    safe_divide,
    share,
    total,
)
from vergence.marketing.spend import social_spend_scale_factor
from vergence.model import ads, codes, facts
from vergence.model.network import filter_to_salons, sum_by_market
from vergence.model.periods import REPORTING_PERIOD, Period
from vergence.model.profiles import is_new, with_customer_type
from vergence.operators.joins import join_dimension
from vergence.operators.totals import sum_by_key, union_by_name
from vergence.sources.tables import Tables
from vergence.storage.schema import nan_to_null

# Funnel stages in order. Pre-booking stages can be attributed only to a channel, and the remaining
# stages only to a client.
CHANNEL_STAGES = ("impressions", "clicks", "sessions")
CLIENT_STAGES = ("bookings", "done", "orders", "revenue")


def market_ad_performance(
    tables: Tables, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return per-platform spend and reach, plus overall CPA, by market and month.

    Social spend is scaled to match actual account-level spend. Reach is left as reported.
    """
    platform_filters = {"social": ads.is_social(), "search": ads.is_search()}
    reach_cols = {
        f"{platform}_{measure}": F.when(is_platform, F.col(measure))
        for measure in ("impressions", "clicks")
        for platform, is_platform in platform_filters.items()
    }
    reach_cols["search_conversions"] = F.when(ads.is_search(), F.col("conversions"))
    cost_cols = {
        name: F.when(cond, F.col("cost")) for name, cond in platform_filters.items()
    }
    cost_cols["unscaled"] = F.when(~ads.is_social(), F.col("cost"))
    regional_ads = nan_to_null(
        ads.regional_rows(tables.ad_reports, tables.places, period)
    )
    monthly_totals = sum_by_key(
        regional_ads.withColumns(reach_cols | cost_cols),
        filter_to_salons(facts.bookings(tables.visits, period), tables.salons),
        by=["area", "month"],
        measures=[*reach_cols, *cost_cols, "bookings"],
    )
    social_spend = F.col("social") * social_spend_scale_factor(tables.ad_reports)
    return monthly_totals.select(
        "area",
        "month",
        social_spend.alias("social_spend"),
        F.col("search").cast("double").alias("search_spend"),
        (social_spend + F.col("unscaled")).alias("spend"),
        *reach_cols,
        "bookings",
    ).withColumn("cpa", null_to_zero(safe_divide("spend", "bookings")))


def city_cpa(tables: Tables, period: Period) -> DataFrame:
    """Return CPA by market, with social spend scaled to match account-level spend.

    Spend is included only for months with at least one booking. An ``efficiency`` above 1 means
    that the market's share of bookings exceeds its share of spend.
    """
    monthly_totals = market_ad_performance(tables, period).where(F.col("bookings") > 0)
    return sum_by_market(
        tables.salons, monthly_totals, measures=["bookings", "spend"]
    ).withColumns(
        {
            "cpa": null_to_zero(safe_divide("spend", "bookings")),
            "efficiency": safe_divide(share("bookings"), share("spend")),
        }
    )


def _salon_activity(tables: Tables, period: Period) -> DataFrame:
    return filter_to_salons(
        facts.activity(tables.visits, tables.order_lines, period), tables.salons
    )


def new_customer_cpa(tables: Tables, period: Period) -> DataFrame:
    """Return new-customer CPA and return on ad spend (ROAS) by market.

    All spend is attributed to new customers. Returning customers are assumed to be organic.
    """
    spend = ads.market_rows(tables.ad_reports, tables.places, tables.salons, period)
    measures = ["bookings", *facts.BASKET_MEASURES]
    activity = _salon_activity(tables, period).select("client_id", "area", *measures)
    segmented = with_customer_type(activity, tables.customer_profiles, measures)
    combined = union_by_name(
        tables.salons.select("area"), spend.select("area", "cost"), segmented
    )
    cost = total("cost")
    bookings = total("bookings")
    new_bookings = total("bookings", is_new())
    aov_new = safe_divide(
        from_cents(total("glasses_cents", is_new())), total("glasses", is_new())
    )
    return combined.groupBy("area").agg(
        cost.cast("double").alias("spend"),
        bookings.alias("bookings"),
        new_bookings.alias("new_bookings"),
        safe_divide(cost, new_bookings).alias("cpa_new"),
        safe_divide(cost, bookings).alias("cpa_blended"),
        aov_new.alias("aov_new"),
        safe_divide(aov_new, safe_divide(cost, new_bookings)).alias("roas"),
    )


def _channel_stages(tables: Tables, period: Period) -> DataFrame:
    """Return additive measures for ``CHANNEL_STAGES``, overall and per advertising channel."""
    reach = ads.market_rows(tables.ad_reports, tables.places, tables.salons, period)
    sessions = join_dimension(
        tables.site_traffic.where(period.covers("traffic_date")),
        tables.salons.select("city", "area").distinct(),
        "city",
    )
    combined = union_by_name(
        reach.select(
            "area", F.col("platform").alias("channel"), "impressions", "clicks"
        ),
        sessions.select("area", "channel", "sessions"),
    )
    return combined.withColumns(
        {
            f"{channel}_{stage}": F.when(F.col("channel") == channel, F.col(stage))
            for channel in (codes.SOCIAL, codes.SEARCH)
            for stage in CHANNEL_STAGES
        }
    )


def _client_stages(tables: Tables, period: Period) -> DataFrame:
    """Return additive measures for ``CLIENT_STAGES``, overall and for new customers.

    Revenue is in cents.
    """
    summed_stages = [stage for stage in CLIENT_STAGES if stage != "orders"]
    is_order = F.col("order_number").isNotNull()
    return (
        with_customer_type(_salon_activity(tables, period), tables.customer_profiles)
        .withColumnRenamed("cents", "revenue")
        .groupBy("area", "order_number")
        .agg(
            *[F.sum(stage).alias(stage) for stage in summed_stages],
            *[total(stage, is_new()).alias(f"new_{stage}") for stage in summed_stages],
            facts.indicator(is_order).alias("orders"),
            facts.indicator(is_order & F.bool_or(is_new())).alias("new_orders"),
        )
    )


def marketing_funnel(tables: Tables, period: Period) -> DataFrame:
    """Return each market's funnel from impressions to revenue, with step conversion rates."""
    segments = {
        codes.SOCIAL: CHANNEL_STAGES,
        codes.SEARCH: CHANNEL_STAGES,
        "new": CLIENT_STAGES,
    }
    stages = (*CHANNEL_STAGES, *CLIENT_STAGES)
    totals = sum_by_market(
        tables.salons,
        _channel_stages(tables, period),
        _client_stages(tables, period),
        measures=[
            *stages,
            *(f"{s}_{stage}" for s in segments for stage in segments[s]),
        ],
    ).withColumns({column: from_cents(column) for column in ("revenue", "new_revenue")})

    def build_step_row(
        step: int, stage: str, previous_stage: str | None
    ) -> dict[str, object]:
        metrics = {
            "value": F.col(stage),
            "step_rate": safe_divide(stage, previous_stage) if previous_stage else None,
            **{
                f"{s}_value": F.col(f"{s}_{stage}") if stage in segments[s] else None
                for s in segments
            },
        }
        metric_cols = {
            name: F.lit(metric).cast("double") for name, metric in metrics.items()
        }
        return {"step": step, "stage": stage, **metric_cols}

    steps = enumerate(zip(stages, (None, *stages)), 1)
    return totals.select(
        "area", explode_rows(build_step_row(step, *pair) for step, pair in steps)
    )
