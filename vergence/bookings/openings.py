"""Market impact and ramp-up of newly opened salons."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.dates import month_index
from vergence.functions.numbers import safe_divide, total
from vergence.model import facts
from vergence.model.network import filter_to_salons, open_in_month, sum_by_salon_month
from vergence.model.periods import Period, history, month_start
from vergence.operators.joins import join_dimension
from vergence.operators.totals import sum_by_key, union_by_name


def _is_new_salon(period: Period) -> Column:
    """Match salons opened on or after the start of ``period``, excluding relocations."""
    return (F.col("opened_date") >= period.first) & F.col("relocated_from").isNull()


def opening_impact(
    visits: DataFrame, salons: DataFrame, as_of: date, months: int = 6
) -> DataFrame:
    """Compute average monthly bookings for each new salon and the incumbents in its market.

    Compares the ``months`` before the opening month with up to ``months`` elapsed months after
    it. ``cannibalisation`` is the fraction of bookings the incumbents lost, and ``net_gain`` is
    the net change in the market's monthly bookings.
    """
    period = history(as_of)
    months_elapsed = month_index(F.lit(period.last)) - month_index("opened_date")
    openings = salons.where(_is_new_salon(period) & (months_elapsed > 0)).select(
        "pos_code",
        "area",
        F.col("opened_date").alias("opening"),
        F.least(F.lit(months), months_elapsed).alias("months_after"),
    )
    bookings = facts.bookings(
        visits, Period(month_start(period.first, -months), period.last)
    )
    monthly = sum_by_key(bookings, by=["pos", "month"], measures=["bookings"])
    market_bookings = join_dimension(
        filter_to_salons(monthly, salons, "opened_date"), openings, "area"
    )

    offset = month_index("month") - month_index("opening")
    is_incumbent = F.col("opened_date") < F.col("opening")
    is_new_salon = F.col("pos") == F.col("pos_code")
    is_before = offset.between(-months, -1)
    is_after = offset.between(1, months)
    incumbents_before = total("bookings", is_incumbent & is_before) / months
    incumbents_after = safe_divide(
        total("bookings", is_incumbent & is_after), "months_after"
    )
    new_salon_after = safe_divide(
        total("bookings", is_new_salon & is_after), "months_after"
    )
    return (
        union_by_name(openings, market_bookings)
        .groupBy("pos_code", "area", "months_after")
        .agg(
            incumbents_before.alias("incumbents_before"),
            incumbents_after.alias("incumbents_after"),
            new_salon_after.alias("own_after"),
            (1 - safe_divide(incumbents_after, incumbents_before)).alias(
                "cannibalisation"
            ),
            (new_salon_after + incumbents_after - incumbents_before).alias("net_gain"),
        )
    )


def salon_ramp(visits: DataFrame, salons: DataFrame, as_of: date) -> DataFrame:
    """Compare each new salon's monthly bookings with the mean of salons open for the full history."""
    period = history(as_of)
    salon_months = sum_by_salon_month(
        salons, period, facts.bookings(visits, period), ["bookings"]
    )
    is_mature = (F.col("opened_date") < period.first) & F.col("closed_date").isNull()
    mature_mean = F.avg(F.when(is_mature, F.col("bookings"))).over(
        Window.partitionBy("month")
    )
    return (
        salon_months.withColumn("mature_mean", mature_mean)
        .where(_is_new_salon(period) & open_in_month())
        .select(
            F.col("pos").alias("pos_code"),
            "month",
            (month_index("month") - month_index("opened_date")).alias("months_open"),
            "bookings",
            "mature_mean",
            safe_divide("bookings", "mature_mean").alias("ramp"),
        )
    )
