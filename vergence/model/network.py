"""The salon network: markets, opening calendars, capacity and reporting levels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.functions.columns import ColumnLike, explode_rows
from vergence.model import codes
from vergence.model.periods import Period
from vergence.operators.joins import join_dimension
from vergence.operators.totals import sum_by_key

# Capacity per salon: 20 exams a day on 26 working days a month.
EXAMS_PER_DAY = 20
EXAMS_PER_MONTH = 26 * EXAMS_PER_DAY


def salons_by_pos(salons: DataFrame) -> DataFrame:
    """Rename the salon key to ``pos``, the join key used by the fact tables."""
    return salons.withColumnRenamed("pos_code", "pos")


def filter_to_salons(facts: DataFrame, salons: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows whose ``pos`` is a salon; add its ``area`` and any extra ``columns``."""
    return join_dimension(
        facts, salons_by_pos(salons).select("pos", "area", *columns), "pos"
    )


def with_salon(facts: DataFrame, salons: DataFrame, *columns: str) -> DataFrame:
    """Left join salon ``columns`` on ``pos``; they are null for web shops and unknown codes."""
    return join_dimension(
        facts, salons_by_pos(salons).select("pos", *columns), "pos", "left"
    )


def with_salon_by_label(
    df: DataFrame, salons: DataFrame, label_col: str, *columns: str
) -> DataFrame:
    """Left join ``pos_code`` and salon ``columns`` on ``label_col``, an export's salon label.

    Labels are looked up, never parsed, because their text may suggest the wrong store. If salons
    share a label, it resolves to the lowest code.
    """
    salon_lookup = salons.groupBy(label_col).agg(
        F.min(F.struct("pos_code", *columns)).alias("owner")
    )
    return join_dimension(
        df, salon_lookup.select(label_col, "owner.*"), label_col, "left"
    )


def with_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into network, market and salon rows, adding ``level`` and ``scope``."""
    scopes = explode_rows(
        [
            {"level": "network", "scope": codes.ALL},
            {"level": "area", "scope": F.col("area")},
            {"level": "salon", "scope": F.col("pos")},
        ]
    )
    return df.select("*", scopes)


def open_on_any_day(first_day: ColumnLike, last_day: ColumnLike) -> Column:
    """True if a salon is open on any day from ``first_day`` to ``last_day``, inclusive.

    ``opened_date`` is inclusive and ``closed_date`` is exclusive.
    """
    return F.greatest("opened_date", first_day) <= F.least(
        F.date_sub("closed_date", 1), last_day
    )


def open_in_month() -> Column:
    """True if a salon is open for at least one day of ``month``."""
    return open_on_any_day("month", F.last_day("month"))


def open_all_month() -> Column:
    """True if a salon is open on every day of ``month``."""
    month_end = F.last_day("month")
    return open_on_any_day("month", "month") & open_on_any_day(month_end, month_end)


def open_days(salons: DataFrame, period: Period) -> DataFrame:
    """Return one row per salon and ``day`` of ``period`` on which it is open."""
    return (
        salons_by_pos(salons)
        .select("*", period.each_day())
        .where(open_on_any_day("day", "day"))
    )


def monthly_capacity(salons: DataFrame, period: Period) -> DataFrame:
    """Return each salon's exam ``capacity`` for each month it is open, without prorating."""
    open_months = (
        salons_by_pos(salons).select("*", period.each_month()).where(open_in_month())
    )
    return open_months.withColumn("capacity", F.lit(EXAMS_PER_MONTH))


def sum_by_market(
    salons: DataFrame, *dfs: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` across ``dfs`` by market, zero-filling markets with no data."""
    return sum_by_key(salons.select("area"), *dfs, by=["area"], measures=measures)


def sum_by_market_month(
    salons: DataFrame, period: Period, *dfs: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` across ``dfs`` by market and month, zero-filling gaps in ``period``."""
    calendar = salons.select("area", period.each_month())
    return sum_by_key(calendar, *dfs, by=["area", "month"], measures=measures)


def sum_by_salon_month(
    salons: DataFrame, period: Period, facts: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` for every salon and month of ``period``, whether open or not.

    The result includes all salon columns, so callers can filter on their own definition of open.
    """
    calendar = salons_by_pos(salons).select("pos", period.each_month())
    totals = sum_by_key(calendar, facts, by=["pos", "month"], measures=measures)
    return join_dimension(totals, salons_by_pos(salons), "pos")
