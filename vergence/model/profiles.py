"""Enrichment of bookings and sale lines with customer profile attributes.

An id can have several profiles, since people share phones. Profiles are therefore aggregated to a
few rows per id before any join, so that duplicate join keys cannot cause a quadratic row explosion.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.functions.text import has_text
from vergence.model import codes
from vergence.operators.joins import join_lookup

# Plausible age range for an adult customer.
ADULT_AGES = (18, 80)
# Reporting bands with inclusive bounds. An age such as 25.5 falls between two and has no band.
AGE_GROUPS = {
    "18-25": (18, 25),
    "26-35": (26, 35),
    "36-45": (36, 45),
    "46-55": (46, 55),
}
OLDEST_GROUP, OLDEST_ABOVE = "55+", 55


def identified_profiles(profiles: DataFrame) -> DataFrame:
    """Keep profiles that have an id, renaming it to ``client_id`` to match the fact tables."""
    return profiles.where(has_text("unique_id")).withColumnRenamed(
        "unique_id", "client_id"
    )


def is_new() -> Column:
    """True where ``customer_type`` marks a new customer."""
    return F.col("customer_type") == codes.NEW


def is_returning() -> Column:
    """True where ``customer_type`` marks a returning customer."""
    return F.col("customer_type") == codes.RETURNING


def zip_prefix() -> Column:
    """Return the postal district: the first two characters of the raw ``zip`` value."""
    return F.substring("zip", 1, 2).alias("zip_prefix")


def age_group() -> Column:
    """Return the reporting band for ``age``, or null if it matches none."""
    age = F.col("age")
    group = F.when(age > OLDEST_ABOVE, OLDEST_GROUP)
    for label, bounds in AGE_GROUPS.items():
        group = group.when(age.between(*bounds), label)
    return group


def adult_profiles(profiles: DataFrame) -> DataFrame:
    """Return identified profiles with a plausible adult age and a known sex."""
    return identified_profiles(profiles).where(
        F.col("age").between(*ADULT_AGES) & F.col("sex").isin(codes.FEMALE, codes.MALE)
    )


def with_customer_type(
    facts: DataFrame,
    profiles: DataFrame,
    additive: Sequence[str] = (),
    summed: bool = False,
) -> DataFrame:
    """Add ``customer_type`` without fan-out. Rows may be pre-aggregated only with ``additive``.

    A client is returning if any of their profiles is returning, otherwise new if any is new,
    otherwise unknown. Set ``summed`` if ``facts`` is already aggregated to a few rows per client.
    """
    type_lookup = (
        identified_profiles(profiles)
        .where(is_new() | is_returning())
        .groupBy("client_id")
        .agg(F.bool_or(is_returning()).alias("_returning"))
    )
    returning_flag = F.col("_returning")
    customer_type = (
        F.when(returning_flag, codes.RETURNING)
        .when(~returning_flag, codes.NEW)
        .otherwise(codes.UNKNOWN)
    )
    joined_df = join_lookup(facts, type_lookup, "client_id", "left", additive, summed)
    return joined_df.withColumn("customer_type", customer_type).drop("_returning")


def with_bookings_by_type(
    facts: DataFrame, profiles: DataFrame, additive: Sequence[str] = ()
) -> DataFrame:
    """Add ``customer_type`` and the measures ``new_bookings`` and ``returning_bookings``."""
    return with_customer_type(facts, profiles, additive).withColumns(
        {
            "new_bookings": F.when(is_new(), F.col("bookings")),
            "returning_bookings": F.when(is_returning(), F.col("bookings")),
        }
    )


def _profile_counts(profiles: DataFrame, attributes: Mapping[str, Column]) -> DataFrame:
    complete_profiles = (
        adult_profiles(profiles).withColumns(attributes).dropna(subset=list(attributes))
    )
    return complete_profiles.groupBy("client_id", *attributes).agg(
        F.count("*").alias("pairs")
    )


def with_demographics(
    facts: DataFrame,
    profiles: DataFrame,
    additive: Sequence[str] = (),
    **attributes: Column
) -> DataFrame:
    """Join each row to the given ``attributes`` of its client's adult profiles.

    A client's profiles with identical attributes collapse into one row, with their count in
    ``pairs``; use it to weight measures. Profiles with a null attribute are dropped, as are rows
    with no matching profile.
    """
    return join_lookup(
        facts, _profile_counts(profiles, attributes), "client_id", additive=additive
    )


def with_demographic_list(
    facts: DataFrame, profiles: DataFrame, **attributes: Column
) -> DataFrame:
    """Like ``with_demographics``, but collect each row's matches into a ``demographics`` array.

    The array is empty for unmatched rows. ``facts`` must have few rows per client.
    """
    demographics_agg = F.collect_list(F.struct(*attributes, "pairs")).alias(
        "demographics"
    )
    client_demographics = (
        _profile_counts(profiles, attributes).groupBy("client_id").agg(demographics_agg)
    )
    joined_df = facts.join(client_demographics, "client_id", "left")
    return joined_df.withColumn("demographics", F.coalesce("demographics", F.array()))


def weight_by_pairs(measure: str) -> Column:
    """Weight ``measure`` by the number of profiles matched in ``with_demographics``."""
    return F.col(measure) * F.col("pairs")
