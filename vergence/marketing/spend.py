"""Ad spend allocation, efficiency and targeting metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import explode_with_total
from vergence.functions.dates import month_index, truncate_to_month, lag_by_period
from vergence.functions.numbers import (
    decimal_divide,
    growth,
    money,
    null_to_zero,
    safe_divide,
    share,
    total,
)
from vergence.model import ads, codes, facts
from vergence.model.periods import REPORTING_PERIOD, Period
from vergence.model.profiles import adult_profiles
from vergence.operators.totals import sum_by_key

# A 90-day total is spread evenly over this many calendar months.
MONTHS_PER_TOTAL = 3

# The social platform's age bands, mapped to their exclusive upper bounds.
AD_AGE_BANDS = {"18-24": 25, "25-34": 35, "35-44": 45, "45-54": 55, "55-64": 65}
OLDEST_AD_BAND = "65+"


def ads_conform(ad_reports: DataFrame, places: DataFrame) -> DataFrame:
    """Conform both platforms' report rows to one schema with ``cost``, ``month`` and ``area``."""
    return ads.with_market(ads.with_cost(ad_reports), places).select(
        "platform",
        "report",
        "report_date",
        "month",
        "campaign_id",
        "region_code",
        "area",
        "age_band",
        "sex",
        F.col("cost").cast(ads.COST),
        "impressions",
        "clicks",
        "conversions",
    )


def ad_spend_monthly(ad_reports: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate ad spend by market and month.

    Search spend uses the report date; social spend is allocated from 90-day regional totals.
    Amounts are rounded only at the end, so the total may differ from the sum of its rounded parts.
    """
    report = F.col("report")
    month = truncate_to_month("report_date")
    regional = ads.with_market(ad_reports, places).dropna(subset="area")
    search = regional.where(ads.is_search() & (report == codes.REGION_REPORT)).select(
        "area", month.alias("month"), ads.search_cost().alias("search")
    )
    covered_months = F.array(
        *[F.add_months(month, -offset) for offset in range(MONTHS_PER_TOTAL)]
    )
    social = regional.where(
        ads.is_social() & (report == codes.REGION_90D_REPORT)
    ).select(
        "area",
        F.explode(covered_months).alias("month"),
        F.col("spend").alias("social_90d"),
    )
    social_spend = decimal_divide("social_90d", F.lit(MONTHS_PER_TOTAL)).cast(
        "decimal(30,12)"
    )
    search_spend = F.col("search").cast("decimal(30,12)")
    amounts = {
        "social": social_spend,
        "search": search_spend,
        "total": social_spend + search_spend,
    }
    return sum_by_key(
        search, social, by=["area", "month"], measures=["search", "social_90d"]
    ).select(
        "area",
        "month",
        *[
            money(F.bround(amount, 2)).alias(f"{name}_spend")
            for name, amount in amounts.items()
        ],
    )


def ad_efficiency(ad_reports: DataFrame) -> DataFrame:
    """Compute monthly cost and performance by campaign, with year-over-year CPM and CPC changes.

    Rows with a null ``campaign_id`` hold the platform's account totals.
    """
    campaign_keys = ["platform", "campaign_id"]
    monthly_metrics = sum_by_key(
        ads.campaign_rows(ad_reports).withColumn(
            "campaign_id", explode_with_total("campaign_id")
        ),
        by=[*campaign_keys, "month"],
        measures=["cost", "impressions", "clicks", "conversions"],
    ).withColumns(
        {
            "cost": F.col("cost").cast(ads.COST),
            "cpm": safe_divide("cost", "impressions") * 1000,
            "cpc": safe_divide("cost", "clicks"),
            "ctr": safe_divide("clicks", "impressions"),
        }
    )

    def yoy_growth(metric: str) -> Column:
        return growth(
            metric, lag_by_period(metric, 12, month_index("month"), *campaign_keys)
        )

    return monthly_metrics.withColumns(
        {"cpm_yoy": yoy_growth("cpm"), "cpc_yoy": yoy_growth("cpc")}
    )


def social_spend_scale_factor(ad_reports: DataFrame) -> Column:
    """Return the factor that scales regional social spend down to actual account spend.

    The platform can attribute one person to several regions, so regional spend exceeds the
    account total. The factor is 1 if there is no regional spend.
    """
    report = F.col("report")
    account_spend = total("cost", report == codes.CAMPAIGN_REPORT)
    regional_spend = total("cost", report == codes.REGION_REPORT)
    social = ads.with_cost(ad_reports.where(ads.is_social()))
    return social.agg(
        F.coalesce(safe_divide(account_spend, regional_spend), F.lit(1.0))
    ).scalar()


def regional_spend_coverage(ad_reports: DataFrame, places: DataFrame) -> DataFrame:
    """Allocate each platform's account spend to markets, with the remainder in a null ``area``.

    Regional social spend exceeds the account total and is scaled down to match. Regional search
    reports omit campaigns without a location, so their spend falls into the remainder.
    """
    is_regional = F.col("report") == codes.REGION_REPORT
    cost = F.col("cost")
    spend_rows = ads.with_market(ads.with_cost(ad_reports), places).withColumns(
        {
            "area": F.when(is_regional, F.col("area")),
            "raw_spend": F.when(is_regional, cost),
            "campaign_cost": F.when(F.col("report") == codes.CAMPAIGN_REPORT, cost),
        }
    )
    measures = ["raw_spend", "campaign_cost"]
    is_original = F.col("copy") == 0
    # Add a null-area copy of each row, counted as zero, so every platform has a remainder row.
    exploded_areas = F.posexplode(F.array("area", F.lit(None))).alias("copy", "area")
    area_totals = (
        sum_by_key(spend_rows, by=["platform", "area"], measures=measures)
        .select("platform", *measures, exploded_areas)
        .groupBy("platform", "area")
        .agg(*[total(measure, is_original).alias(measure) for measure in measures])
    )

    platform_window = Window.partitionBy("platform")
    raw_spend = F.col("raw_spend")
    is_mapped = F.col("area").isNotNull()
    account_spend = F.sum("campaign_cost").over(platform_window)
    factor = F.when(
        ads.is_social(),
        safe_divide(account_spend, F.sum(raw_spend).over(platform_window)),
    ).otherwise(1.0)
    mapped_spend = null_to_zero(
        F.sum(F.when(is_mapped, raw_spend)).over(platform_window) * factor
    )
    spend = F.when(is_mapped, raw_spend * factor).otherwise(
        account_spend - mapped_spend
    )
    return area_totals.select(
        "platform",
        "area",
        account_spend.cast(ads.COST).alias("account_spend"),
        raw_spend.cast(ads.COST),
        factor.alias("factor"),
        spend.alias("spend"),
        safe_divide(spend, account_spend).alias("share"),
    )


def targeting_accuracy(
    ad_reports: DataFrame,
    order_lines: DataFrame,
    profiles: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Compare the share of social spend with the share of glasses buyers by age band and sex.

    A positive ``gap`` means the segment's share of spend exceeds its share of buyers.
    """
    audiences = ad_reports.where(
        ads.is_social() & (F.col("report") == codes.AUDIENCE_90D_REPORT)
    )
    spend = audiences.fillna({"age_band": "Unknown", "sex": "unknown"})
    band_cases = [
        F.when(F.col("age") < limit, band) for band, limit in AD_AGE_BANDS.items()
    ]
    glasses_purchases = facts.purchases(
        order_lines.where(F.col("is_glasses") == 1), period
    )
    buyers = (
        adult_profiles(profiles)
        .select(
            "client_id",
            F.coalesce(*band_cases, F.lit(OLDEST_AD_BAND)).alias("age_band"),
            "sex",
        )
        .distinct()
        .join(glasses_purchases.select("client_id").distinct(), "client_id")
        .withColumn("buyers", F.lit(1))
    )
    return sum_by_key(
        spend, buyers, by=["age_band", "sex"], measures=["spend", "buyers"]
    ).withColumns(
        {
            "spend": money("spend"),
            "spend_share": share("spend"),
            "buyer_share": share("buyers"),
            "gap": share("spend") - share("buyers"),
        }
    )
