"""Joins from fact tables to dimension and lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.session import get_shuffle_partitions

MAX_BROADCAST_DIMENSION_BYTES = 16 * 1024 * 1024
HOT_KEY_SHARE = 0.01
_MIN_SALT_BUCKETS = 64

# Maximum size of a broadcast key bitmap, in 64-bit words.
SIEVE_WORDS = 1 << 20


def _estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a dimension that does not grow with the facts, such as salons or regions.

    The dimension is broadcast after a size check to avoid shuffling the facts. An unexpectedly
    large dimension falls back to a regular shuffle join.
    """
    can_broadcast = _estimated_bytes(dimension) <= MAX_BROADCAST_DIMENSION_BYTES
    return facts.join(F.broadcast(dimension) if can_broadcast else dimension, key, how)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    additive: Sequence[str] = (),
    summed: bool = False,
) -> DataFrame:
    """Join a table that grows with the facts but has few rows per key, such as customers.

    If ``lookup`` is within the session's broadcast threshold, Spark broadcasts it and skew is
    harmless. Above that, hot keys in ``facts`` must be handled. If the caller only needs sums of
    ``additive`` columns, these are pre-aggregated by the remaining columns, which must have low
    cardinality per key. Facts already aggregated this way (``summed``) are joined directly.
    Otherwise the join is salted, which costs an extra pass to find the hot keys.
    """
    if summed or _estimated_bytes(lookup) <= _broadcast_threshold(lookup):
        return facts.join(lookup, key, how)
    if additive:
        sums = [F.sum(name).alias(name) for name in additive]
        return (
            facts.groupBy(*facts.drop(*additive).columns)
            .agg(*sums)
            .join(lookup, key, how)
        )
    return salted_join(facts, lookup, key, how)


def _with_bitmap_match(
    df: DataFrame, keys_df: DataFrame, key: str, seed: int
) -> DataFrame:
    """Add ``_maybe``, a test for ``key`` in ``keys_df`` that can give false positives only."""
    key_hash = F.xxhash64(F.lit(seed), key)
    word_index = F.shiftrightunsigned(key_hash, 6) % SIEVE_WORDS
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return (
        df.withColumn("_word", word_index)
        .join(F.broadcast(bitmap), "_word", "left")
        .withColumn("_maybe", F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0)
        .drop("_word", "_bits")
    )


def bitmap_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Run an exact semi join on materialised rows that are too wide to shuffle, such as vectors.

    A bitmap of the hashed keys filters out most non-matching rows map-side. A key-only join finds
    the false positives, and a second bitmap separates most true matches from them. Only the
    remaining ambiguous rows are shuffled. ``key`` must have the same type on both sides.
    """
    distinct_keys = keys_df.select(key).distinct().withColumn("_wanted", F.lit(True))
    candidates = _with_bitmap_match(df, keys_df, key, seed=0).where("_maybe")
    # Spark would push a semi or anti join below the bitmap filters and run it on every row.
    false_positives = (
        candidates.select(key)
        .join(distinct_keys, key, "left")
        .where(F.col("_wanted").isNull())
    )
    flagged_df = _with_bitmap_match(candidates, false_positives, key, seed=1)
    definite_matches = flagged_df.where(~F.col("_maybe"))
    verified_matches = flagged_df.where("_maybe").join(distinct_keys, key)
    return definite_matches.select(*df.columns).union(
        verified_matches.select(*df.columns)
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread ``facts`` across tasks.

    One shuffle-free pass finds at most ``1 / HOT_KEY_SHARE`` frequent keys. Only their lookup
    rows are replicated, once per salt bucket. Fact rows with a hot or null key are salted by input
    partition id: unlike a content hash, this also spreads identical rows, and a retried task gets
    the same salt. Adaptive query execution handles any remaining, milder skew.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join cannot keep unmatched lookup rows, as {how!r} would"
        )
    num_buckets = max(_MIN_SALT_BUCKETS, get_shuffle_partitions(facts.sparkSession))
    hot_keys = facts.select(key).dropna().freqItems([key], HOT_KEY_SHARE).first()[0]
    is_hot = F.col(key).isin(hot_keys)

    fact_salt = F.when(
        F.col(key).isNull() | is_hot, F.spark_partition_id() % num_buckets
    ).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_buckets - 1).otherwise(0))
    )
    return (
        facts.withColumn("_lane", fact_salt)
        .join(lookup.withColumn("_lane", lookup_salt), [key, "_lane"], how)
        .drop("_lane")
    )
