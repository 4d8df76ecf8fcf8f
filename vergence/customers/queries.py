"""Entry points that run the customer reports against a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vergence.customers import (
    audiences,
    demographics,
    geography,
    identity,
    retention,
    value,
)
from vergence.marts.customers import demographics_temporal
from vergence.model.periods import DEFAULT_AS_OF, REPORTING_PERIOD, last_months
from vergence.model.selection import NO_FILTERS, Selection
from vergence.sources.tables import open_tables
from vergence.storage.warehouse import Warehouse


def phone_identity_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders to booking clients by hashed phone number."""
    tables = open_tables(spark, data_dir)
    return identity.phone_identity_match(tables.phone_orders, tables.visits)


def booking_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly booking-to-order match rate and the conversion rate of matched clients."""
    tables = open_tables(spark, data_dir)
    return identity.booking_conversion(tables.phone_orders, tables.visits)


def exam_aov_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uplift in average order value for buyers who have booked an exam."""
    tables = open_tables(spark, data_dir)
    return identity.exam_aov_uplift(tables.phone_orders, tables.visits)


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime revenue and the VIP flag for each client."""
    return value.customer_ltv(open_tables(spark, data_dir).order_lines)


def approx_ltv_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of lifetime revenue per market."""
    tables = open_tables(spark, data_dir)
    return value.approx_ltv_percentiles(tables.order_lines, tables.salons)


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write an HLL sketch per salon and month, then estimate distinct buyers per rollup level."""
    tables = open_tables(spark, data_dir)
    sketches = value.buyer_sketches(tables.order_lines, tables.salons)
    return value.estimate_distinct_buyers(
        Warehouse(spark, target).replace("buyer_sketches", sketches)
    )


def campaign_audiences(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Write the three outreach lists, partitioned by audience."""
    tables = open_tables(spark, data_dir)
    audience_members = audiences.campaign_audiences(
        tables.order_lines, tables.visits, tables.customer_profiles, as_of
    )
    partition_cols = {"audience": F.col("audience")}
    return Warehouse(spark, target).replace(
        "campaign_audiences", audience_members, partition_cols
    )


def opportunity_sizing(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate incremental bookings and revenue per campaign audience."""
    tables = open_tables(spark, data_dir)
    return audiences.opportunity_sizing(tables.order_lines, tables.visits, as_of)


def new_vs_returning(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute monthly metrics per market for new and returning customers.

    The customer type filter is applied after aggregation, so shares are relative to all customers.
    """
    tables = selection.place().of(open_tables(spark, data_dir))
    sources = tables.visits, tables.order_lines, tables.customer_profiles, tables.salons
    return selection.of_type(
        retention.new_vs_returning(*sources, selection.period(REPORTING_PERIOD))
    )


def repeat_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat purchase rate per market and first-purchase year."""
    tables = open_tables(spark, data_dir)
    return retention.repeat_conversion(tables.order_lines, tables.salons)


def order_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of customer order frequency per home city."""
    return retention.order_frequency_distribution(
        open_tables(spark, data_dir).customer_profiles
    )


def core_audience_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of women aged 25 to 44 in each market."""
    tables = open_tables(spark, data_dir)
    return demographics.core_audience_share(
        tables.visits, tables.order_lines, tables.customer_profiles, tables.salons
    )


def age_city_matrix(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Write glasses sales by market, year and age group, along with a revenue crosstab."""
    tables = selection.of(open_tables(spark, data_dir))
    warehouse = Warehouse(spark, target)
    sources = tables.order_lines, tables.customer_profiles, tables.salons
    aggregated = demographics.age_city_matrix(
        *sources, selection.period(REPORTING_PERIOD)
    )
    matrix = warehouse.replace("age_city_matrix", aggregated)
    warehouse.replace(
        "age_city_crosstab", demographics.age_city_crosstab(matrix, tables.salons)
    )
    return matrix


def demographic_revenue_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client counts and the revenue effect of age mix changes per market and year."""
    tables = open_tables(spark, data_dir)
    return demographics.demographic_revenue_effect(
        tables.order_lines, tables.customer_profiles, tables.salons
    )


def age_segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly bookings and glasses revenue by market and age group."""
    tables = open_tables(spark, data_dir)
    return demographics.age_segment_trend(
        tables.visits, tables.order_lines, tables.customer_profiles, tables.salons
    )


def demographic_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly change in each market's age and sex mix."""
    tables = open_tables(spark, data_dir)
    mart = demographics_temporal(tables.visits, tables.customer_profiles, tables.salons)
    return demographics.demographic_shift(mart, tables.salons)


def zip_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer locations, ranking the largest and flagging those not targeted by ads."""
    tables = open_tables(spark, data_dir)
    return geography.zip_heatmap(tables.customer_profiles, tables.places)


def salon_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers within 5, 10 and 20 km of each salon."""
    tables = open_tables(spark, data_dir)
    return geography.salon_catchment(
        tables.customer_profiles, tables.places, tables.salons
    )


def cross_city_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers living in towns without a salon."""
    tables = open_tables(spark, data_dir)
    return geography.cross_city_flow(tables.customer_profiles, tables.salons)


def expansion_signals(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank postal districts outside every open salon's catchment by revenue from residents."""
    return geography.expansion_signals(
        open_tables(spark, data_dir), last_months(as_of), as_of
    )


def salon_zip_reach(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count clients per salon and postal prefix, flagging prefixes new in the last 12 months."""
    tables = open_tables(spark, data_dir)
    recent_period = last_months(as_of)
    return geography.salon_zip_reach(
        tables.visits, tables.customer_profiles, tables.salons, recent_period
    )
