"""Entry points that run the statistical reports on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vergence.diagnostics import causes, correlations, series
from vergence.model.periods import DEFAULT_AS_OF, Period, history
from vergence.sources.tables import open_tables

SEARCH_HISTORY_START = date(2024, 1, 1)
DEFAULT_DIP_MONTH = date(2025, 9, 1)


def metric_correlation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute correlations between each market's bookings, cancellations, revenue and spend."""
    return correlations.metric_correlation(open_tables(spark, data_dir), history(as_of))


def spend_booking_audit(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Test per market whether changes in spend correlate with changes in bookings."""
    return correlations.spend_booking_audit(
        open_tables(spark, data_dir), history(as_of)
    )


def brand_lead_correlation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Correlate each market's brand searches with its bookings in the following month."""
    period = Period(SEARCH_HISTORY_START, history(as_of).last)
    return correlations.brand_lead_correlation(open_tables(spark, data_dir), period)


def ad_lag_correlation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute lagged correlations of advertising with footfall and calendar fill per market."""
    return correlations.ad_lag_correlation(open_tables(spark, data_dir), history(as_of))


def time_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag months that are outliers relative to each salon's own history."""
    tables = open_tables(spark, data_dir)
    return series.time_anomalies(
        tables.visits, tables.order_lines, tables.salons, history(as_of)
    )


def booking_forecast(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each market's bookings for the next twelve months from trend and seasonality."""
    tables = open_tables(spark, data_dir)
    return series.booking_forecast(tables.visits, tables.salons, history(as_of))


def dip_diagnosis(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_DIP_MONTH
) -> DataFrame:
    """Break down the changes in bookings, advertising and web traffic in a dip month."""
    return series.dip_diagnosis(open_tables(spark, data_dir), month)


def dip_factors(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Test each month against closures, prices, unpaid traffic, brand searches and seasonality."""
    return causes.dip_factors(open_tables(spark, data_dir), history(as_of))
