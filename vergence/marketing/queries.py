"""Entry points that run the marketing reports on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vergence.marketing import acquisition, economics, search, spend
from vergence.model import facts
from vergence.model.periods import DEFAULT_AS_OF, last_months
from vergence.model.selection import NO_FILTERS, UNSUPPORTED_SPEND_FILTERS, Selection
from vergence.sources.tables import open_tables
from vergence.storage.warehouse import Warehouse


def ads_conform(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write both platforms' reports to one table with conformed cost, month and market columns."""
    tables = open_tables(spark, data_dir)
    conformed = spend.ads_conform(tables.ad_reports, tables.places)
    return Warehouse(spark, target).replace(
        "ads", conformed, {"year": F.year("report_date")}
    )


def ad_spend_monthly(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write the mart of ad spend by market and month."""
    tables = open_tables(spark, data_dir)
    mart = spend.ad_spend_monthly(tables.ad_reports, tables.places)
    return Warehouse(spark, target).replace("ad_spend_monthly", mart)


def ad_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly CPM and CPC by campaign and platform, with year-over-year changes."""
    return spend.ad_efficiency(open_tables(spark, data_dir).ad_reports)


def regional_spend_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile regional ad spend with account totals."""
    tables = open_tables(spark, data_dir)
    return spend.regional_spend_coverage(tables.ad_reports, tables.places)


def targeting_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the demographic split of social ad spend with that of glasses buyers."""
    tables = open_tables(spark, data_dir)
    return spend.targeting_accuracy(
        tables.ad_reports, tables.order_lines, tables.customer_profiles
    )


def _filter_markets(report: DataFrame, selection: Selection) -> DataFrame:
    """Filter markets after the report is built, so that comparisons still use all markets."""
    selection.refuse(*UNSUPPORTED_SPEND_FILTERS)
    return report.where(selection.has_salon())


def market_ad_performance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write the mart of monthly reach, spend and cost per booking by market."""
    mart = acquisition.market_ad_performance(open_tables(spark, data_dir))
    return Warehouse(spark, target).replace("market_ad_performance", mart)


def city_cpa(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Report ad cost per booking by market, over the last twelve months by default."""
    tables = open_tables(spark, data_dir)
    period = selection.period(last_months(as_of))
    return _filter_markets(acquisition.city_cpa(tables, period), selection)


def new_customer_cpa(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Report cost per new-customer booking and the return on that spend by market."""
    tables = open_tables(spark, data_dir)
    period = selection.period(last_months(as_of))
    return _filter_markets(acquisition.new_customer_cpa(tables, period), selection)


def marketing_funnel(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report each market's funnel from impressions to revenue over the last twelve months."""
    return acquisition.marketing_funnel(
        open_tables(spark, data_dir), last_months(as_of)
    )


def account_cpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chain-wide ad spend per booking, by year and overall."""
    tables = open_tables(spark, data_dir)
    return economics.account_cpa(tables.visits, tables.ad_reports)


def booking_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly cost, revenue and margin per booking."""
    tables = open_tables(spark, data_dir)
    annual_totals = economics.yearly_totals(
        tables.visits, tables.order_lines, tables.ad_reports
    )
    return economics.booking_economics(annual_totals)


def scaling_lever(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report break-even cost per booking and projected margin for budget scaling scenarios."""
    tables = open_tables(spark, data_dir)
    annual_totals = economics.yearly_totals(
        tables.visits, tables.order_lines, tables.ad_reports
    )
    return economics.budget_scaling_scenarios(annual_totals, base_year=as_of.year - 1)


def brand_barometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's monthly share of brand search clicks with its share of bookings."""
    tables = open_tables(spark, data_dir)
    bookings = facts.bookings(tables.visits)
    return search.brand_barometer(tables.search_queries, bookings, tables.salons)


def organic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly trends in organic traffic and search performance."""
    tables = open_tables(spark, data_dir)
    return search.organic_health(tables.site_traffic, tables.search_queries)


def top_nonbrand_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 non-brand queries by clicks."""
    return search.top_nonbrand_queries(open_tables(spark, data_dir).search_queries)


def query_position_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly changes in search position for the top non-brand queries."""
    return search.query_position_trend(open_tables(spark, data_dir).search_queries)
