"""Monthly root cause analysis of declines in bookings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import explode_rows
from vergence.functions.dates import month_index, truncate_to_month
from vergence.functions.numbers import growth, safe_divide
from vergence.model import ads, codes, facts, searches
from vergence.model.network import filter_to_salons
from vergence.model.periods import Period
from vergence.operators.joins import join_dimension
from vergence.operators.totals import sum_by_key
from vergence.sources.tables import Tables

# An increase is adverse for these factors; a decrease is adverse for all others.
AD_COST_METRICS = ("social_cpm", "social_cpc")

_MONTHS_PER_YEAR = 12


def _bookings_by_closure(tables: Tables, period: Period) -> DataFrame:
    """Aggregate monthly bookings per salon, with separate counts for closure-affected salons.

    ``affected`` holds the bookings if a closure or relocation affects the salon that month, and
    ``affected_later`` holds them if one affects it a year later.
    """
    closures = tables.salons.select("pos_code", "closed_date").toDF(
        "relocated_from", "moved_date"
    )
    salons = join_dimension(tables.salons, closures, "relocated_from", "left")
    monthly_bookings = sum_by_key(
        facts.bookings(tables.visits, period),
        by=["pos", "month"],
        measures=["bookings"],
    )

    def affected_bookings(month_offset: int) -> Column:
        recently_closed, recently_relocated = (
            (month_index("month") + month_offset - month_index(date_col)).between(
                0, _MONTHS_PER_YEAR
            )
            for date_col in ("closed_date", "moved_date")
        )
        return F.when(recently_closed | recently_relocated, F.col("bookings"))

    return filter_to_salons(
        monthly_bookings, salons, "closed_date", "moved_date"
    ).withColumns(
        {
            "affected": affected_bookings(0),
            "affected_later": affected_bookings(_MONTHS_PER_YEAR),
        }
    )


def dip_factors(tables: Tables, period: Period) -> DataFrame:
    """Compare each factor's monthly ``value`` with its ``baseline`` and flag adverse changes.

    Baselines by factor:

    - Bookings, in total and for salons closed or relocated within a year: one year earlier.
    - Social CPM and CPC: two years earlier.
    - Month-over-month bookings ratio: its mean for the same month in prior years.
    - Organic traffic: the minimum over all prior months.
    - Brand searches: the previous month.
    """
    organic_sessions = tables.site_traffic.where(
        period.covers("traffic_date") & (F.col("channel") == codes.ORGANIC)
    ).select(truncate_to_month("traffic_date").alias("month"), "sessions")
    brand_searches = tables.search_queries.where(
        period.covers("search_date") & searches.contains_brand()
    )
    booking_measures = ["bookings", "affected", "affected_later"]
    monthly_totals = sum_by_key(
        tables.salons.sparkSession.range(1).select(period.each_month()),
        _bookings_by_closure(tables, period),
        ads.campaign_rows(tables.ad_reports, period).where(ads.is_social()),
        organic_sessions,
        brand_searches.select(
            truncate_to_month("search_date").alias("month"),
            F.col("clicks").alias("brand"),
        ),
        by=["month"],
        measures=[
            *booking_measures,
            "cost",
            "impressions",
            "clicks",
            "sessions",
            "brand",
        ],
    )

    def lag_months(metric: Column | str, n_months: int) -> Column:
        return F.lag(metric, n_months).over(Window.orderBy("month"))

    history_window = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    cpm = safe_divide("cost", "impressions") * 1000
    cpc = safe_divide("cost", "clicks")
    factors = {
        "bookings": (F.col("bookings"), lag_months("bookings", _MONTHS_PER_YEAR)),
        "closures": (F.col("affected"), lag_months("affected_later", _MONTHS_PER_YEAR)),
        "seasonality": (
            F.col("step"),
            F.avg("step").over(history_window.partitionBy(F.month("month"))),
        ),
        "social_cpm": (cpm, lag_months(cpm, 2 * _MONTHS_PER_YEAR)),
        "social_cpc": (cpc, lag_months(cpc, 2 * _MONTHS_PER_YEAR)),
        "organic": (F.col("sessions"), F.min("sessions").over(history_window)),
        "brand_search": (F.col("brand"), lag_months("brand", 1)),
    }
    baselines = {
        f"usual_{name}": expr.cast("double") for name, (_, expr) in factors.items()
    }
    factor_rows = explode_rows(
        {
            "factor": name,
            "value": metric.cast("double"),
            "baseline": F.col(f"usual_{name}"),
        }
        for name, (metric, _) in factors.items()
    )
    value = F.col("value")
    baseline = F.col("baseline")
    is_adverse = F.when(
        F.col("factor").isin(*AD_COST_METRICS), value > baseline
    ).otherwise(value < baseline)
    return (
        monthly_totals.withColumn(
            "step", safe_divide("bookings", lag_months("bookings", 1))
        )
        .withColumns(baselines)
        .select("month", factor_rows)
        .withColumns(
            {"change": growth(value, baseline), "adverse": is_adverse.eqNullSafe(True)}
        )
    )
