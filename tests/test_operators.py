"""Tests for the skew-resistant operators against brute-force reference implementations."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples
from vergence.operators import joins
from vergence.operators.distinct import preaggregate_distinct, distinct_count
from vergence.operators.overlaps import frequent_pairs
from vergence.operators.quantiles import Quantile, exact_quantiles
from vergence.operators.ranking import top_rows, with_count_rank
from vergence.operators.timelines import TimelineSpec
from vergence.operators.totals import sum_by_key


@pytest.fixture
def skewed_facts(spark):
    """Return facts where a third of the rows share one hot key and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(row_id % 6 != 1, row_id.cast("string"))
    return spark.range(0, 6_000, numPartitions=24).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("2", 3), (None, 4)], "key string, n int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed_facts, lookup, how):
    salted = joins.salted_join(skewed_facts, lookup, "key", how)
    assert collect_sorted_tuples(salted) == collect_sorted_tuples(
        skewed_facts.join(lookup, "key", how)
    )


def test_large_lookup_join_spreads_hot_and_null_keys_across_partitions(
    spark, skewed_facts, lookup, no_auto_broadcast
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = joins.join_lookup(skewed_facts, lookup, "key", "left")
        key_partitions = collect_sorted_tuples(
            joined.select("key", F.spark_partition_id())
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for key in ("hot", None):
        rows_per_partition = Counter(
            partition_id for row_key, partition_id in key_partitions if row_key == key
        )
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_salted_join_rejects_unsupported_join_type(skewed_facts, lookup):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(skewed_facts, lookup, "key", "full")


@pytest.mark.parametrize(("rows", "is_broadcast"), [(1_000, True), (10**9, False)])
def test_join_dimension_broadcasts_only_small_tables(
    spark, no_auto_broadcast, capsys, rows, is_broadcast
):
    joins.join_dimension(spark.range(10**10), spark.range(rows), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) is is_broadcast


def test_sum_by_key_zero_fills_missing_measures_without_fan_out(spark):
    calendar = spark.createDataFrame([(1,), (2,), (2,)], "day int")
    visits = spark.createDataFrame([(1, 1), (1, 1), (None, 1)], "day int, visits int")
    sales = spark.createDataFrame([(1, 5), (1, 7), (1, None)], "day int, sales int")
    daily_totals = sum_by_key(
        calendar, visits, sales, by=["day"], measures=["visits", "sales"]
    )
    assert collect_sorted_tuples(daily_totals) == [(None, 1, 0), (1, 2, 12), (2, 0, 0)]


@pytest.mark.parametrize("level", [(), ("shop",), ("day",), ("shop", "day")])
def test_distinct_counts_roll_up_exactly(spark, level):
    rng = random.Random(0)
    order_ids = [*range(150), *[7] * 70, None, None]
    rows = [
        (rng.choice("abc"), rng.randrange(9), rng.choice(order_ids), 1)
        for _ in range(200)
    ]
    lines = spark.createDataFrame(
        [*rows, ("z", 0, None, 1)], "shop string, day int, o int, n int"
    )
    preaggregated = preaggregate_distinct(lines, "o", ["shop", "day"], ["n"])
    actual = preaggregated.groupBy(*level).agg(distinct_count(), F.sum("n"))
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(
        lines.groupBy(*level).agg(F.count_distinct("o"), F.sum("n"))
    )


def test_count_rank_preserves_ties_and_top_rows_breaks_ties(spark):
    rows = [("x", "a", 5), ("x", "b", 5), ("x", "c", 2), ("x", "d", 9), ("y", "e", 1)]
    sales = spark.createDataFrame(rows, "shop string, item string, n long")
    ranked = with_count_rank(sales, "n", "place", per=["shop"])
    assert collect_sorted_tuples(ranked, "item", "place") == [
        ("a", 2),
        ("b", 2),
        ("c", 4),
        ("d", 1),
        ("e", 1),
    ]
    sort_keys = [F.desc("n"), "item"]
    assert collect_sorted_tuples(
        top_rows(sales, 2, sort_keys, "place"), "place", "item"
    ) == [(1, "d"), (2, "a")]
    assert collect_sorted_tuples(
        top_rows(sales, 1, sort_keys, "place", per=["shop"]), "item"
    ) == [("d",), ("e",)]


@pytest.mark.parametrize(
    ("slice_length", "flag_share"), [(1, 0.6), (5, 0.9), (40, 0.5), (999, 1)]
)
def test_timeline_computes_lead_and_run_position_across_slices(
    spark, slice_length, flag_share
):
    rng = random.Random(slice_length)
    rows = sorted(
        (key, time, rng.random() < flag_share or rng.choice([False, None]))
        for key, count in (("hot", 300), ("some", 25), ("two", 2), ("one", 1))
        for time in rng.sample(range(400), count)
    )
    expected = []
    for key, group in groupby(rows, key=lambda row: row[0]):
        timeline, run_position = list(group), 0
        for (_, time, flag), next_row in zip(timeline, [*timeline[1:], None]):
            run_position = run_position + 1 if flag else 0
            expected.append((key, time, next_row and next_row[1], run_position))

    rng.shuffle(rows)
    events = spark.createDataFrame(rows, "key string, time int, flag boolean")
    actual = TimelineSpec("key", ["time"], slice_length).annotate(
        events, ["time"], run_of=F.col("flag")
    )
    assert (
        collect_sorted_tuples(actual, "key", "time", "next.time", "run_position")
        == expected
    )


def test_hot_key_with_identical_timestamps_is_split_across_slices(spark):
    key = (
        F.when(F.col("id") % 3 == 0, "hot")
        .otherwise(F.col("id").cast("string"))
        .alias("key")
    )
    events = spark.range(60_000).select(
        key, F.lit("2025-01-01 09:00:00").alias("at"), "id"
    )
    sliced = TimelineSpec("key", ["at", "id"], slice_rows=1_000).with_slice(events)
    assert (
        sliced.groupBy("key", "_slice").count().agg(F.max("count")).first()[0] < 5_000
    )


@pytest.mark.parametrize(
    "values",
    [
        pytest.param([3.5], id="single"),
        pytest.param([1.0, 2.0], id="pair"),
        pytest.param([0.0] * 700 + [1e15, -1e15, 5e-324], id="mostly equal"),
        pytest.param(
            np.random.default_rng(1).lognormal(0, 8, 60_000).tolist(), id="long tail"
        ),
    ],
)
@pytest.mark.parametrize("sortable_rows", [1, 10_000])
def test_quantiles_are_exact(spark, values, sortable_rows):
    probabilities = [0, 0.5, 0.9, 1]
    df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "x double"
    ).cache()
    actual = exact_quantiles(df, "x", probabilities, sortable_rows)
    df.unpersist()
    assert [q.lower for q in actual] == list(
        np.quantile(values, probabilities, method="lower")
    )
    assert [q.upper for q in actual] == list(
        np.quantile(values, probabilities, method="higher")
    )
    assert [q.value for q in actual] == pytest.approx(
        np.quantile(values, probabilities), rel=1e-9
    )


def test_quantiles_distinguish_decimals_beyond_double_precision(spark):
    amounts = [
        Decimal("9000000000000000.00") + Decimal(cents) / 100 for cents in range(1, 12)
    ]
    df = spark.createDataFrame([(amount,) for amount in amounts], "x decimal(18,2)")
    [actual] = exact_quantiles(df, "x", [0.9], sortable_rows=2)
    assert actual.lower == actual.upper == amounts[9]


def test_empty_input_returns_empty_quantile(spark):
    assert exact_quantiles(spark.range(0), "id", [0.5]) == [Quantile()]


@pytest.mark.parametrize("giants", [0, 1, 2, 4])
@pytest.mark.parametrize("min_support", [1, 3])
def test_frequent_pairs_are_exact_across_basket_sizes(spark, giants, min_support):
    rng = random.Random(giants)
    sizes = [rng.randint(1, 4) for _ in range(80)] + [30, 28, 25, 25][:giants]
    baskets = [sorted(rng.sample(range(30), size)) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, support, item_counts[a], item_counts[b], len(baskets))
        for (a, b), support in sorted(pair_counts.items())
        if support >= min_support
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    lines = spark.createDataFrame(rows + rows[:20], "basket int, item int")
    assert (
        collect_sorted_tuples(
            frequent_pairs(lines, "basket", "item", min_support, strip_items=7)
        )
        == expected
    )


def test_oversized_basket_is_counted_without_pair_explosion(spark):
    oversized_basket = spark.range(200_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("item")
    )
    small_baskets = spark.createDataFrame(
        [(1, 5), (1, 6), (2, 5), (2, 6)], "basket int, item long"
    )
    pairs = frequent_pairs(
        oversized_basket.union(small_baskets), "basket", "item", min_support=3
    )
    assert collect_sorted_tuples(pairs) == [(5, 6, 3, 3, 3, 3)]
