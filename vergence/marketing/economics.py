"""Chain-wide unit economics per booking and budget scaling scenarios."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import explode_with_total, explode_rows
from vergence.functions.numbers import from_cents, safe_divide, total
from vergence.model import ads, codes, facts
from vergence.model.periods import REPORTING_PERIOD, REPORTING_START
from vergence.operators.totals import sum_by_key


def _yearly_spend(ad_reports: DataFrame) -> DataFrame:
    return ads.campaign_rows(ad_reports, REPORTING_PERIOD).withColumn(
        "year", F.year("report_date")
    )


def _yearly_bookings(visits: DataFrame) -> DataFrame:
    """Return domestic bookings with their registration year, which is when the ads took effect."""
    registrations = facts.registrations(facts.domestic_visits(visits), REPORTING_PERIOD)
    return registrations.withColumn("year", F.year("day"))


def account_cpa(visits: DataFrame, ad_reports: DataFrame) -> DataFrame:
    """Compute account-level cost per booking (CPA) by registration year, plus an ``ALL`` total.

    This is the only exact CPA, because it does not depend on regional attribution.
    """
    spend_cols = {
        "social_spend": F.when(ads.is_social(), F.col("cost")),
        "search_spend": F.when(ads.is_search(), F.col("cost")),
        "spend": F.col("cost"),
    }
    measures = ["bookings", *spend_cols]
    spend = _yearly_spend(ad_reports).withColumns(spend_cols)
    annual_totals = sum_by_key(
        _yearly_bookings(visits), spend, by=["year"], measures=measures
    )
    periods = annual_totals.withColumn(
        "period", explode_with_total(F.col("year").cast("string"), codes.ALL)
    )
    return (
        sum_by_key(periods, by=["period"], measures=measures)
        .withColumns({name: F.col(name).cast(ads.COST) for name in spend_cols})
        .withColumn("cpa", safe_divide("spend", "bookings"))
    )


def yearly_totals(
    visits: DataFrame, order_lines: DataFrame, ad_reports: DataFrame
) -> DataFrame:
    """Aggregate bookings, ad cost and revenue from matched clients by year.

    A client is matched if they have both a booking and a purchase, not necessarily in the same
    year. Both facts are first aggregated by client and year to avoid revenue fan-out.
    """
    client_years = sum_by_key(
        _yearly_bookings(visits),
        facts.purchases(order_lines).withColumn("year", F.year("day")),
        by=["client_id", "year"],
        measures=["bookings", "done", "lines", "cents"],
    )
    client_window = Window.partitionBy("client_id")
    is_matched = (F.max("bookings").over(client_window) > 0) & (
        F.max("lines").over(client_window) > 0
    )
    matched_cols = {
        f"matched_{m}": F.when(is_matched, F.col(m)) for m in ("cents", "done")
    }
    annual_totals = sum_by_key(
        client_years.withColumns(matched_cols),
        _yearly_spend(ad_reports),
        by=["year"],
        measures=["bookings", "done", "cost", *matched_cols],
    )
    return annual_totals.withColumn(
        "matched_revenue", from_cents("matched_cents")
    ).drop("matched_cents")


def booking_economics(annual_totals: DataFrame) -> DataFrame:
    """Compute per-booking cost, revenue and margin for each ``yearly_totals`` row with bookings."""
    cpa = safe_divide("cost", "bookings")
    revenue_per_booking = safe_divide("matched_revenue", "bookings")
    return annual_totals.where(F.col("bookings") > 0).select(
        "year",
        "bookings",
        safe_divide("done", "bookings").alias("done_rate"),
        F.col("cost").cast("double").alias("spend"),
        cpa.alias("cpa"),
        "matched_revenue",
        revenue_per_booking.alias("revenue_per_booking"),
        (revenue_per_booking - cpa).alias("margin"),
        safe_divide("matched_revenue", "matched_done").alias("revenue_per_done"),
    )


def budget_scaling_scenarios(
    annual_totals: DataFrame,
    base_year: int,
    budget_pcts: Sequence[int] = (100, 150, 200),
    cpa_pcts: Sequence[int] = (100, 125, 150),
) -> DataFrame:
    """Project the margin for the year after ``base_year`` under each budget and CPA scenario.

    Revenue per booking is projected using its CAGR since the start of reporting. Break-even CPA
    is the projected revenue multiplied by the exam completion rate.
    """

    def per_booking(measure: str, year: int) -> Column:
        in_year = F.col("year") == year
        return safe_divide(total(measure, in_year), total("bookings", in_year))

    revenue_per_booking = per_booking("matched_revenue", base_year)
    growth_factor = safe_divide(
        revenue_per_booking, per_booking("matched_revenue", REPORTING_START.year)
    )
    exponent = safe_divide(F.lit(1), F.lit(base_year - REPORTING_START.year))
    cagr = F.when(growth_factor >= 0, F.pow(growth_factor, exponent) - 1)
    baseline = annual_totals.agg(
        cagr.alias("cagr"),
        (revenue_per_booking * (1 + cagr)).alias("projected_revenue"),
        (revenue_per_booking * (1 + cagr) * per_booking("done", base_year)).alias(
            "breakeven_cpa"
        ),
        total("cost", F.col("year") == base_year).cast("double").alias("base_budget"),
        per_booking("cost", base_year).alias("base_cpa"),
    )

    scenarios = explode_rows(
        {"budget_pct": budget, "cpa_pct": cpa}
        for budget, cpa in product(budget_pcts, cpa_pcts)
    )
    budget = F.col("base_budget") * F.col("budget_pct") / 100
    cpa = F.col("base_cpa") * F.col("cpa_pct") / 100
    return baseline.select(scenarios, "*").select(
        "budget_pct",
        "cpa_pct",
        "cagr",
        "projected_revenue",
        "breakeven_cpa",
        budget.alias("budget"),
        cpa.alias("cpa"),
        safe_divide(budget, cpa).alias("bookings"),
        (F.col("breakeven_cpa") - cpa).alias("headroom"),
        (safe_divide(budget, cpa) * (F.col("projected_revenue") - cpa)).alias(
            "total_margin"
        ),
    )
