"""The warehouse's marketing tables, built from the advertising, search and web traffic feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.functions.dates import truncate_to_month
from vergence.functions.text import has_text
from vergence.marts.catalog import WarehouseTable
from vergence.model import ads, codes
from vergence.operators.totals import sum_by_key, union_by_name
from vergence.sources.tables import Tables
from vergence.storage.schema import nan_to_null

TOP_QUERIES = 500

_AD_MEASURES = ["cost", "impressions", "clicks", "conversions"]
_AD_COLUMNS = f"cost {ads.COST}, impressions bigint, clicks bigint, conversions double"
_RESULT_MEASURES = ["impressions", "clicks"]
_RESULT_COLUMNS = "impressions bigint, clicks bigint"

# The platforms' own labels for an unknown region, age band or sex.
_UNKNOWN_LABELS = {"region_code": "Unknown", "age_band": "Unknown", "sex": "unknown"}


def _ad_table(
    name: str, platform: str, report: str, **key_types: str
) -> WarehouseTable:
    """Define a table that sums one platform's report by the columns in ``key_types``."""

    def build(sources: Tables) -> DataFrame:
        report_filter = (F.col("platform") == platform) & (F.col("report") == report)
        report_rows = nan_to_null(
            ads.with_cost(sources.ad_reports.where(report_filter))
        ).fillna(_UNKNOWN_LABELS)
        return sum_by_key(report_rows, by=list(key_types), measures=_AD_MEASURES)

    return WarehouseTable(
        name, build, ", ".join([*map(" ".join, key_types.items()), _AD_COLUMNS])
    )


def _top_queries(sources: Tables) -> DataFrame:
    nonblank_queries = sources.search_queries.where(has_text("search_query"))
    totals = sum_by_key(
        nonblank_queries, by=["search_query"], measures=_RESULT_MEASURES
    )
    return totals.orderBy(F.desc("clicks"), "search_query").limit(TOP_QUERIES)


def _organic_months(sources: Tables) -> DataFrame:
    organic = sources.site_traffic.where(F.col("channel") == codes.ORGANIC)
    with_month = organic.withColumn("month", truncate_to_month("traffic_date"))
    return sum_by_key(with_month, by=["month"], measures=["sessions"])


MARKETING_TABLES = (
    _ad_table(
        "search_ads_monthly",
        codes.SEARCH,
        codes.CAMPAIGN_REPORT,
        month="date",
        campaign_id="long",
    ),
    _ad_table(
        "search_ads_geo",
        codes.SEARCH,
        codes.REGION_REPORT,
        month="date",
        region_code="string",
    ),
    _ad_table(
        "social_regional",
        codes.SOCIAL,
        codes.REGION_90D_REPORT,
        report_date="date",
        region_code="string",
    ),
    _ad_table(
        "social_demographics",
        codes.SOCIAL,
        codes.AUDIENCE_90D_REPORT,
        report_date="date",
        age_band="string",
        sex="string",
    ),
    WarehouseTable(
        "search_daily",
        lambda t: sum_by_key(
            t.search_queries, by=["search_date"], measures=_RESULT_MEASURES
        ),
        f"search_date date, {_RESULT_COLUMNS}",
    ),
    WarehouseTable(
        "search_top_queries", _top_queries, f"search_query string, {_RESULT_COLUMNS}"
    ),
    WarehouseTable("organic_monthly", _organic_months, "month date, sessions bigint"),
)


def union_marketing_tables(tables_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union the marketing tables, with the date key as ``period`` and other keys as ``member``."""
    measures = [*_AD_MEASURES, "sessions"]

    def build_key_columns(name: str, table: DataFrame) -> dict[str, Column]:
        key_types = table.drop(*measures).dtypes
        date_keys = [key for key, data_type in key_types if data_type == "date"]
        other_keys = [key for key, data_type in key_types if data_type != "date"]
        return {
            "table_name": F.lit(name),
            "period": F.col(date_keys[0]) if date_keys else F.lit(None),
            "member": F.concat_ws("/", *other_keys) if other_keys else F.lit(None),
        }

    tables = [
        table.withColumns(build_key_columns(name, table))
        for name, table in tables_by_name.items()
    ]
    return union_by_name(*tables).select("table_name", "period", "member", *measures)
