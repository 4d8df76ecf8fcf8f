"""Bookings and glasses sales by client age and sex.

Each fact row is counted once per adult profile matching its client id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import explode_with_total
from vergence.functions.dates import lag_by_period
from vergence.functions.numbers import (
    decimal_divide,
    from_cents,
    growth,
    null_to_zero,
    safe_divide,
    share,
    total,
)
from vergence.model import codes, facts
from vergence.model.network import filter_to_salons
from vergence.model.periods import REPORTING_PERIOD, Period
from vergence.model.profiles import (
    AGE_GROUPS,
    OLDEST_GROUP,
    age_group,
    weight_by_pairs,
    with_demographics,
)
from vergence.operators.distinct import preaggregate_distinct, distinct_count
from vergence.operators.totals import sum_by_key

# The core audience is women in this age range (lower bound inclusive, upper bound exclusive).
CORE_AGES = (25, 45)

_MONTHLY_MEASURES = ("bookings", "lines", "cents")


def _bookings_and_glasses(
    visits: DataFrame, order_lines: DataFrame, salons: DataFrame, period: Period
) -> DataFrame:
    glasses_lines = order_lines.where(F.col("is_glasses") == 1)
    activity = filter_to_salons(facts.activity(visits, glasses_lines, period), salons)
    return activity.select("client_id", "area", "month", *_MONTHLY_MEASURES)


def core_audience_share(
    visits: DataFrame,
    order_lines: DataFrame,
    profiles: DataFrame,
    salons: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Compute the core audience's share of bookings and glasses revenue per market and month."""
    age, (min_age, max_age_exclusive) = F.col("age"), CORE_AGES
    is_core = (
        (F.col("sex") == codes.FEMALE) & (age >= min_age) & (age < max_age_exclusive)
    )
    activity = _bookings_and_glasses(visits, order_lines, salons, period)
    bookings = weight_by_pairs("bookings")
    cents = weight_by_pairs("cents")

    def core_share(measure: Column) -> Column:
        return safe_divide(total(measure, where=F.col("is_core")), total(measure))

    return (
        with_demographics(activity, profiles, _MONTHLY_MEASURES, is_core=is_core)
        .groupBy("area", "month")
        .agg(
            total(bookings).alias("bookings"),
            from_cents(total(cents)).alias("revenue"),
            core_share(bookings).alias("core_booking_share"),
            core_share(cents).alias("core_revenue_share"),
        )
    )


def _join_lines_with_demographics(
    order_lines: DataFrame, profiles: DataFrame, salons: DataFrame, period: Period
) -> DataFrame:
    lines = filter_to_salons(facts.glasses_lines(order_lines, period), salons)
    return with_demographics(lines, profiles, age_group=age_group()).withColumns(
        {"year": F.year("day"), "cents": weight_by_pairs("cents")}
    )


def age_city_matrix(
    order_lines: DataFrame,
    profiles: DataFrame,
    salons: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Aggregate glasses revenue, orders and average order value by market, year and age group.

    Area ``TOTAL`` is the rollup across markets and a null year is the rollup across years. ``pct``
    is the age group's percentage of revenue within that area and year.
    """
    lines = _join_lines_with_demographics(order_lines, profiles, salons, period)
    keys = ["area", "year", "age_group"]
    aggregated = (
        preaggregate_distinct(lines, "order_number", keys, ["cents"])
        .withColumn("area", explode_with_total("area", codes.TOTAL))
        .withColumn("year", explode_with_total("year"))
        .groupBy(*keys)
        .agg(
            from_cents(F.sum("cents")).alias("revenue"),
            distinct_count().alias("orders"),
        )
    )
    total_revenue = F.sum("revenue").over(Window.partitionBy("area", "year"))
    pct = F.bround(decimal_divide(100 * F.col("revenue"), total_revenue), 1).cast(
        "double"
    )
    prev_revenue = lag_by_period("revenue", 1, "year", "area", "age_group")
    return aggregated.select(
        *keys,
        "revenue",
        null_to_zero(pct).alias("pct"),
        "orders",
        null_to_zero(safe_divide("revenue", "orders")).alias("aov"),
        F.when(F.col("year").isNotNull(), growth("revenue", prev_revenue)).alias(
            "revenue_yoy"
        ),
    )


def age_city_crosstab(
    matrix: DataFrame,
    salons: DataFrame,
    measure: str = "revenue",
    year: int | None = None,
) -> DataFrame:
    """Pivot one ``measure`` of ``age_city_matrix`` to a row per age group and a column per market.

    Every market in ``salons`` gets a column, as does ``TOTAL``, even with no sales. ``year``
    selects a single year; None selects the rollup across years.
    """
    markets = sorted(area for (area,) in salons.select("area").distinct().collect())
    year_rows = matrix.where(F.col("year").eqNullSafe(year))
    return (
        year_rows.groupBy("age_group")
        .pivot("area", [*markets, codes.TOTAL])
        .agg(F.first(measure))
    )


def demographic_revenue_effect(
    order_lines: DataFrame,
    profiles: DataFrame,
    salons: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Decompose each age group's yearly change in glasses revenue into volume, basket and age mix.

    ``volume_effect`` is the change expected at the whole market's order growth rate, and
    ``basket_effect`` is the change due to average order value. ``shift_effect`` is the residual.
    """
    keys = ["area", "year", "age_group"]
    measures = ["clients", "orders", "cents"]
    age_group_totals = (
        _join_lines_with_demographics(order_lines, profiles, salons, period)
        .withColumn("area", explode_with_total("area", codes.TOTAL))
        .groupBy(*keys)
        .agg(
            F.count_distinct("client_id"),
            F.count_distinct("order_number"),
            F.sum("cents"),
        )
        .toDF("area", "year", "own_group", *measures)
        .withColumn("age_group", F.explode(F.lit([*AGE_GROUPS, OLDEST_GROUP])))
        .groupBy(*keys)
        .agg(
            *[
                total(m, F.col("own_group") == F.col("age_group")).alias(m)
                for m in measures
            ]
        )
        .withColumn(
            "all_orders", F.sum("orders").over(Window.partitionBy("area", "year"))
        )
    )
    prev_cents, prev_orders, prev_all_orders = (
        lag_by_period(measure, 1, "year", "area", "age_group")
        for measure in ("cents", "orders", "all_orders")
    )
    change = F.col("cents") - prev_cents
    volume = prev_cents * growth("all_orders", prev_all_orders)
    basket = null_to_zero(
        F.col("cents") - F.col("orders") * safe_divide(prev_cents, prev_orders)
    )
    effects = {"volume": volume, "basket": basket, "shift": change - volume - basket}
    return age_group_totals.select(
        *keys,
        "clients",
        "orders",
        facts.revenue(),
        from_cents(change).alias("revenue_change"),
        *[
            F.when(volume.isNotNull(), F.round(effect / 100, 6)).alias(f"{name}_effect")
            for name, effect in effects.items()
        ],
    )


def age_segment_trend(
    visits: DataFrame,
    order_lines: DataFrame,
    profiles: DataFrame,
    salons: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Aggregate monthly bookings, glasses revenue and distinct buyers by market and age group."""
    activity = _bookings_and_glasses(visits, order_lines, salons, period)
    buyer_id = F.when(F.col("lines").isNotNull(), F.col("client_id"))
    return (
        with_demographics(activity, profiles, _MONTHLY_MEASURES, age_group=age_group())
        .groupBy("area", "age_group", "month")
        .agg(
            total(weight_by_pairs("bookings")).alias("bookings"),
            from_cents(total(weight_by_pairs("cents"))).alias("revenue"),
            F.count_distinct(buyer_id).alias("buyers"),
        )
    )


def demographic_shift(demographics_temporal: DataFrame, salons: DataFrame) -> DataFrame:
    """Compute the yearly change in each market's age and sex mix from the per-salon mart."""
    segments = sum_by_key(
        filter_to_salons(demographics_temporal, salons),
        by=["area", "year", "age_group", "sex"],
        measures=["bookings"],
    ).withColumn("share", share("bookings", "area", "year"))

    def lag_one_year(measure: str) -> Column:
        return lag_by_period(measure, 1, "year", "area", "age_group", "sex")

    return segments.withColumns(
        {
            "share_change": F.col("share") - lag_one_year("share"),
            "growth": growth("bookings", lag_one_year("bookings")),
        }
    )
