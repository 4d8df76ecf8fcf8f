"""Dashboard breakdowns for every filter combination and for time grains from year to day."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import explode_with_total, explode_rows
from vergence.functions.numbers import safe_divide, share
from vergence.functions.text import has_text
from vergence.model import ads, codes, facts
from vergence.model.network import filter_to_salons, with_scopes
from vergence.model.periods import GRAINS, REPORTING_PERIOD, Period, spanning_period
from vergence.model.profiles import (
    age_group,
    weight_by_pairs,
    with_customer_type,
    with_demographic_list,
)
from vergence.operators.distinct import first_occurrence_flag
from vergence.operators.ranking import top_rows
from vergence.operators.totals import sum_by_key, union_by_name, explode_time_grains
from vergence.products.mix import BUSINESS_LABELS, MIX_ATTRIBUTES, get_business_label
from vergence.session import checkpointed, estimate_partitions
from vergence.sources.tables import Tables

MAX_LISTED_MODELS = 10

# Source file bytes per task when counting buyers. Each task sorts its rows uncompressed and
# exploded by section, so it needs many times this much memory.
SOURCE_BYTES_PER_TASK = 8 * 1024 * 1024

_MEASURES = ["bookings", "lines", "cents"]
_FILTER_COLUMNS = ["level", "scope", "customer_type", "period"]
# Key columns that identify a location at each level.
_LOCATION_KEYS_BY_LEVEL = {"network": [], "area": ["area"], "salon": ["area", "pos"]}


def _aggregate_client_totals(
    tables: Tables, periods: Mapping[str, Period]
) -> DataFrame:
    """Sum measures per client and salon, separately by ``month``, ``model`` and ``lens``.

    Separate grouping keeps row counts low even for the skewed walk-in id, so each client's rows fit
    in one task. ``covered`` has one flag per entry in ``periods``, true if the row falls within it.
    """
    span = spanning_period(periods.values())
    measures = [*_MEASURES, *facts.BASKET_MEASURES]
    keys = ["client_id", "pos", "month"]
    is_glasses = F.col("glasses") == 1
    model = F.when(is_glasses & has_text("product_name"), F.col("product_name")).alias(
        "model"
    )
    lens = F.when(
        is_glasses,
        F.struct(*[get_business_label(name).alias(name) for name in MIX_ATTRIBUTES]),
    )
    sales_cols = [model, lens.alias("lens"), "lines", "cents", *facts.BASKET_MEASURES]
    activity = union_by_name(
        facts.bookings(tables.visits, span).select(*keys, "bookings"),
        facts.sale_lines(tables.order_lines, span).select(*keys, *sales_cols),
    )
    dimensions = ["month", "model", "lens"]
    exploded = (
        filter_to_salons(activity, tables.salons)
        .withColumn(
            "covered", F.array(*[period.covers("month") for period in periods.values()])
        )
        .withColumn("aspect", F.explode(F.lit(dimensions)))
        .withColumns(
            {name: F.when(F.col("aspect") == name, F.col(name)) for name in dimensions}
        )
        .dropna("all", subset=dimensions)
    )
    totals = sum_by_key(
        exploded,
        by=["client_id", "area", "pos", "covered", *dimensions],
        measures=measures,
    )
    return totals.repartition(
        estimate_partitions(activity, SOURCE_BYTES_PER_TASK), "client_id"
    )


def _explode_sections(totals: DataFrame) -> DataFrame:
    """Explode each row of ``totals`` into one row per ``section`` and ``member`` it contributes to.

    ``member`` is left null in the age section, since all of a client's age bands get the same rows.
    """

    def build_entry(
        section: str, member: Column, condition: Column, *measures: Column
    ) -> Column:
        fields = F.lit(section), member, condition, *(measures or map(F.col, _MEASURES))
        names = "section", "member", "counts", *_MEASURES
        return F.struct(*[field.alias(name) for field, name in zip(fields, names)])

    is_month = F.col("month").isNotNull()
    model = F.col("model")
    lens = F.col("lens")
    bookings, glasses, glasses_cents = map(
        F.col, ("bookings", "glasses", "glasses_cents")
    )
    in_age_section = is_month & (bookings + glasses > 0)
    entries = F.array(
        build_entry("total", F.lit(codes.ALL), is_month),
        build_entry("month", F.substring("month", 1, len("YYYY-MM")), is_month),
        build_entry(
            "age",
            F.lit(None).cast("string"),
            in_age_section,
            bookings,
            glasses,
            glasses_cents,
        ),
        build_entry("model", model, model.isNotNull()),
        *[build_entry(name, lens[name], lens.isNotNull()) for name in MIX_ATTRIBUTES],
    )
    return totals.select(
        "client_id", "area", "pos", "covered", F.inline(entries)
    ).where("counts")


def _with_profiles(section_rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``customer_type`` and allocate the age section's rows to the client's age bands."""
    with_types = with_customer_type(section_rows, profiles, summed=True)
    with_demographics = with_demographic_list(with_types, profiles, band=age_group())
    is_age = F.col("section") == "age"
    weighted_measures = {
        m: F.when(is_age, weight_by_pairs(m)).otherwise(F.col(m)) for m in _MEASURES
    }
    return (
        with_demographics.select(
            "*", F.inline_outer(F.when(is_age, F.col("demographics")))
        )
        .where(~is_age | F.col("band").isNotNull())
        .withColumns({"member": F.coalesce("band", "member"), **weighted_measures})
    )


def _aggregate_salon_measures(
    tables: Tables, periods: Mapping[str, Period]
) -> DataFrame:
    """Sum measures by salon, customer type, period and member, with buyer counts for each level.

    A buyer is attributed to one salon in the network and one per market, so counts are additive.
    """
    buyer_keys = ["client_id", "section", "member"]
    is_buyer = (F.col("lines") > 0) & F.col("client_id").isNotNull()
    buyer_flags = {
        f"{level}_{i}": first_occurrence_flag(
            is_buyer & F.col("covered")[i],
            [*buyer_keys, *location_keys],
            ["area", "pos"],
        )
        for level, location_keys in _LOCATION_KEYS_BY_LEVEL.items()
        for i in range(len(periods))
    }
    exploded_periods = explode_rows(
        {"period": label, "covers": F.col("covered")[i]}
        | {
            f"{level}_buyers": F.col(f"{level}_{i}")
            for level in _LOCATION_KEYS_BY_LEVEL
        }
        for i, label in enumerate(periods)
    )
    flagged = _explode_sections(_aggregate_client_totals(tables, periods)).withColumns(
        buyer_flags
    )
    # Flagging leaves the rows sorted by client, so the following joins need not buffer them again.
    enriched = _with_profiles(flagged, tables.customer_profiles)
    return sum_by_key(
        enriched.select("*", exploded_periods).where("covers"),
        by=["area", "pos", "customer_type", "period", "section", "member"],
        measures=[
            *_MEASURES,
            *[f"{level}_buyers" for level in _LOCATION_KEYS_BY_LEVEL],
        ],
    )


def build_filtered_sections(tables: Tables, periods: Mapping[str, Period]) -> DataFrame:
    """Aggregate bookings, lines, buyers and revenue by month, age, lens option and model.

    Covers every filter combination of location, customer type and period; ``periods`` span whole
    months. Only the top ``MAX_LISTED_MODELS`` models by line count are returned, but shares are
    relative to all models. Distinct buyer counts are exact and are computed before rows are
    exploded by level and customer type.
    """
    buyers = F.coalesce(
        *[
            F.when(F.col("level") == level, F.col(f"{level}_buyers"))
            for level in _LOCATION_KEYS_BY_LEVEL
        ]
    )
    section_keys = [*_FILTER_COLUMNS, "section"]
    is_sum = F.col("is_sum")
    members = (
        with_scopes(_aggregate_salon_measures(tables, periods))
        .withColumn("customer_type", explode_with_total("customer_type", codes.TOTAL))
        .where(F.col("customer_type") != codes.UNKNOWN)
        .groupBy(*section_keys, "member")
        .agg(*[F.sum(m).alias(m) for m in _MEASURES], F.sum(buyers).alias("buyers"))
        # Rank each section's total row ahead of its members, so no task needs all the models.
        .withColumn("is_sum", F.explode(F.lit([False, True])))
        .withColumn("member", F.when(~is_sum, F.col("member")))
    )
    totals = sum_by_key(
        members, by=[*section_keys, "is_sum", "member"], measures=[*_MEASURES, "buyers"]
    )
    candidates = totals.withColumn(
        "uncontested", F.when(F.col("section") != "model", F.col("member"))
    )
    sort_order = [is_sum.desc(), F.desc("lines"), "member"]
    ranked = top_rows(
        candidates,
        MAX_LISTED_MODELS + 1,
        sort_order,
        "place",
        per=[*section_keys, "uncontested"],
    )
    total_cents = F.max(F.when(is_sum, F.col("cents"))).over(
        Window.partitionBy(*section_keys)
    )
    return (
        ranked.withColumn("revenue_share", safe_divide("cents", total_cents))
        .where(~is_sum)
        .select(
            *section_keys,
            "member",
            "bookings",
            "lines",
            "buyers",
            facts.revenue(),
            "revenue_share",
        )
    )


def series_drill_down(tables: Tables, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Aggregate customer types, product mix and ad spend at every time grain and level.

    Network spend is the ad accounts' total; market spend is the reported spend of its regions.
    """
    keys = ["level", "scope", "series", "member"]
    daily_keys = ["pos", "day"]
    bookings = facts.bookings(tables.visits, period).select(
        "client_id", *daily_keys, "bookings"
    )
    bookings_by_type = with_customer_type(
        bookings, tables.customer_profiles, ["bookings"]
    ).select(*daily_keys, F.lit("customer_type"), "customer_type", "bookings")
    attributes = explode_rows(
        {"series": name, "member": get_business_label(name)} for name in BUSINESS_LABELS
    )
    mix = facts.glasses_lines(tables.order_lines, period).select(
        *daily_keys, attributes, "lines"
    )
    counts = sum_by_key(
        mix.union(bookings_by_type),
        by=[*daily_keys, "series", "member"],
        measures=["lines"],
    )

    regional_spend = ads.regional_rows(tables.ad_reports, tables.places, period)
    spend = union_by_name(
        ads.campaign_rows(tables.ad_reports, period), regional_spend
    ).select(
        F.when(F.col("area").isNull(), "network").otherwise("area").alias("level"),
        F.coalesce("area", F.lit(codes.ALL)).alias("scope"),
        F.lit("spend").alias("series"),
        F.col("platform").alias("member"),
        F.col("report_date").alias("day"),
        "cost",
    )
    daily_totals = union_by_name(
        with_scopes(filter_to_salons(counts, tables.salons)),
        sum_by_key(spend, by=[*keys, "day"], measures=["cost"]),
    )
    group_keys = ["grain", "period_start", *keys]
    totals = sum_by_key(
        explode_time_grains(daily_totals, "day", GRAINS),
        by=group_keys,
        measures=["lines", "cost"],
    )
    value = F.col("lines") + F.col("cost")
    return totals.select(
        *group_keys,
        value.cast("double").alias("value"),
        share(value, *group_keys[:-1]).alias("share"),
    )
