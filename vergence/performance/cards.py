"""KPI cards for the dashboard landing page, one per market."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vergence.bookings.capacity import HORIZON_DAYS, salon_outlook
from vergence.functions.numbers import growth, safe_divide
from vergence.model import facts, searches
from vergence.model.facts import BASKET_MEASURES, CONSTRUCTION_MEASURES
from vergence.model.network import filter_to_salons, sum_by_market
from vergence.model.periods import last_months, next_days
from vergence.model.profiles import with_bookings_by_type
from vergence.model.selection import NO_FILTERS, Selection
from vergence.sources.tables import Tables


def city_cards(
    tables: Tables, as_of: date, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute sales, bookings, brand searches and upcoming fill rate for each selected market.

    ``status`` is ``top`` if the card's revenue is positive and no market, selected or not, exceeds
    it. Otherwise it is ``growing``, ``declining`` or ``flat``, based on year-over-year revenue.
    The fill rate includes all customer types because they share one booking calendar.
    """
    period = selection.period(last_months(as_of))
    horizon = next_days(as_of, HORIZON_DAYS)
    segment_tables = selection.everywhere().of(tables)
    prior_period = period.year_earlier()
    salons = tables.salons.withColumn("chosen", facts.indicator(selection.has_salon()))
    selected_salons = salons.where(selection.has_salon())

    additive_measures = ("bookings", "cents", *BASKET_MEASURES, *CONSTRUCTION_MEASURES)
    activity = facts.activity(segment_tables.visits, segment_tables.order_lines, period)
    salon_activity = filter_to_salons(activity, salons, "chosen").select(
        "area",
        "client_id",
        F.col("cents").alias("market_cents"),
        *[
            (F.col(measure) * F.col("chosen")).alias(measure)
            for measure in additive_measures
        ],
    )
    prior_sales = filter_to_salons(
        facts.sale_lines(segment_tables.order_lines, prior_period), selected_salons
    )
    prior_clicks = searches.brand_clicks(
        tables.search_queries, selected_salons, prior_period
    )
    type_measures = ("new_bookings", "returning_bookings")
    comparison_measures = (
        "market_cents",
        "earlier_cents",
        "brand_clicks",
        "earlier_clicks",
    )
    markets = sum_by_market(
        salons,
        selected_salons,
        with_bookings_by_type(
            salon_activity,
            tables.customer_profiles,
            ["market_cents", *additive_measures],
        ),
        prior_sales.select("area", F.col("cents").alias("earlier_cents")),
        searches.brand_clicks(tables.search_queries, selected_salons, period),
        prior_clicks.select("area", F.col("brand_clicks").alias("earlier_clicks")),
        salon_outlook(facts.bookings(tables.visits, horizon), selected_salons, horizon),
        measures=[
            "chosen",
            *additive_measures,
            *type_measures,
            *comparison_measures,
            "planned",
            "capacity",
        ],
    )

    cents = F.col("cents")
    prior_cents = F.col("earlier_cents")
    status = (
        F.when(
            (cents > 0) & (cents >= F.max("market_cents").over(Window.partitionBy())),
            "top",
        )
        .when(cents > prior_cents, "growing")
        .when(cents < prior_cents, "declining")
        .otherwise("flat")
    )
    cards = markets.withColumn("status", status).where(F.col("chosen") > 0)
    return cards.select(
        "area",
        facts.revenue(),
        growth(cents, prior_cents).alias("revenue_yoy"),
        "bookings",
        *type_measures,
        facts.aov().alias("aov"),
        facts.premium_share().alias("premium_share"),
        safe_divide("planned", "capacity").alias("fill_rate"),
        "brand_clicks",
        growth("brand_clicks", "earlier_clicks").alias("brand_yoy"),
        "status",
    )
