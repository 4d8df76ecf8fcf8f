"""Item pair co-occurrence counts for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.operators.totals import union_by_name
from vergence.session import checkpointed, get_shuffle_partitions

# Larger baskets are split into strips (chunks) of this many items to parallelise pair generation.
STRIP_ITEMS = 256


def explode_pairs(
    df: DataFrame,
    items_col: str,
    first_col: str,
    second_col: str,
    with_itself: bool = False,
    leaders: int | None = None,
) -> DataFrame:
    """Replace the sorted array ``items_col`` with one row per pair of an item and a later item.

    The cost is quadratic, so either the array size must be bounded or ``leaders`` must restrict
    the first item to that many leading elements.
    """
    first_items = F.slice(items_col, 1, leaders) if leaders else F.col(items_col)
    second_items = F.slice(
        items_col, F.col("_index") + (1 if with_itself else 2), F.size(items_col)
    )
    return (
        df.select("*", F.posexplode(first_items).alias("_index", first_col))
        .withColumn(second_col, F.explode(second_items))
        .drop(items_col, "_index")
    )


def _split_into_strips(baskets: DataFrame, strip_items: int) -> DataFrame:
    """Return each basket's ``items``, expanding large baskets into one suffix per strip offset.

    A large basket is replicated at most once per task and is only sliced after the shuffle.
    """
    basket_size = F.size("items")
    num_partitions = get_shuffle_partitions(baskets.sparkSession)
    max_initial_offset = F.least(basket_size, F.lit(num_partitions * strip_items))
    suffixes = (
        baskets.where(basket_size > strip_items)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), max_initial_offset, F.lit(strip_items))),
        )
        .repartition(num_partitions, "basket", "start")
        .withColumn(
            "start",
            F.explode(
                F.sequence("start", basket_size, F.lit(num_partitions * strip_items))
            ),
        )
        .withColumn("items", F.slice("items", "start", basket_size))
    )
    return union_by_name(baskets.where(basket_size <= strip_items), suffixes).select(
        "items"
    )


def frequent_pairs(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: int,
    strip_items: int = STRIP_ITEMS,
) -> DataFrame:
    """Return the exact set of pairs ``item_a < item_b`` found in at least ``min_support`` baskets.

    Also returns the pair's ``support``, each item's support (``support_a``, ``support_b``) and the
    total number of ``baskets``.

    A catch-all basket, such as a dummy order number, would generate more pairs than all others
    combined. The ``min_support - 1`` largest baskets cannot make a pair frequent on their own, so
    they are excluded from pair generation and only add support to candidates from other baskets.
    Rows are deduplicated first, so basket size is bounded by the number of distinct items.
    """
    baskets = checkpointed(
        df.select(F.col(basket_col).alias("basket"), F.col(item_col).alias("item"))
        .distinct()
        .groupBy("basket")
        .agg(
            F.sort_array(F.collect_list("item")).alias("items"),
            F.count("*").alias("size"),
        )
    )
    largest_sizes = baskets.select("size").orderBy(F.desc("size")).limit(min_support)
    is_oversized = F.col("size") > largest_sizes.agg(F.min("size")).scalar()

    strips = _split_into_strips(baskets.where(~is_oversized), strip_items)
    pairs = (
        explode_pairs(strips, "items", "item_a", "item_b", leaders=strip_items)
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("counted"))
    )
    item_stats = (
        baskets.withColumn("held_back", F.when(is_oversized, F.col("basket")))
        .select(F.explode("items").alias("item"), "held_back")
        .groupBy("item")
        .agg(F.count("*"), F.collect_list("held_back"))
    )
    for side in "ab":
        side_stats = item_stats.toDF(
            f"item_{side}", f"support_{side}", f"held_back_{side}"
        )
        pairs = pairs.join(side_stats, f"item_{side}")

    support = F.col("counted") + F.size(F.array_intersect("held_back_a", "held_back_b"))
    return pairs.where(support >= min_support).select(
        "item_a",
        "item_b",
        support.alias("support"),
        "support_a",
        "support_b",
        baskets.agg(F.count("*")).scalar().alias("baskets"),
    )
