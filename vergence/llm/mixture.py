"""Sample sources to match target weights, where a document may belong to multiple sources.

Word counts are aggregated by source membership pattern. A minimum-cost flow sets each pattern's
word quota, which is filled with full epochs plus a seeded sample of documents. The result is a
small sampling rule per pattern, so applying it does not shuffle the documents.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.llm.flow import Pattern, Source, allocate_capped_targets, min_cost_flow
from vergence.llm.tasks import evaluate_once, unique_column_name
from vergence.llm.words import NON_SPACE
from vergence.session import checkpointed

MAX_EPOCHS = 3
MAX_PATTERNS = 50_000

# Exclusive upper bound on sampling hashes (the ``draw`` column). Each iteration splits a pattern's
# hash range into at most ``_FAN_OUT`` buckets, until about ``_POOL`` candidate documents remain to
# fill the rest of its quota individually.
_HASH_RANGE = 1 << 62
_FAN_OUT = 1024
_POOL = 128

type Weights = Mapping[Source, float] | Callable[
    [Sequence[Source]], Mapping[Source, float]
]


def _source_pattern(documents: DataFrame) -> Column:
    if documents.select("source").dtypes[0][1].startswith("array"):
        sources = F.coalesce(F.col("source").cast("array<string>"), F.array())
        return F.array_sort(F.array_distinct(sources))
    return F.array(F.col("source").cast("string"))


def _sampling_hash(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(_HASH_RANGE))


def _copy_count(rule: Column, sampling_hash: Column) -> Column:
    return rule.epochs + (
        (sampling_hash < rule.low) | F.array_contains(rule.picked, sampling_hash)
    ).cast("long")


@dataclass(frozen=True)
class Mixture:
    """A data mixture plan. Sizes, targets and the pattern-to-source flow are measured in words."""

    source_sizes: Mapping[Source, int]
    targets: Mapping[Source, float]
    flow: Mapping[Pattern, Mapping[Source, int]]
    seed: int
    sized: DataFrame
    rules: DataFrame

    def allocation(self) -> DataFrame:
        """Return each document's allocation.

        Columns are ``doc_id``, ``sources``, ``size``, ``copies`` and ``taken`` (words sampled).
        """
        copies = _copy_count(F.col("rule"), F.col("draw"))
        return self.sized.join(F.broadcast(self.rules), "sources").select(
            "doc_id",
            "sources",
            "size",
            copies.alias("copies"),
            (copies * F.col("size")).alias("taken"),
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Sample the documents this plan was built for, emitting one unchanged row per copy."""
        sources_col, rule_col, copy_col = (
            unique_column_name(documents, n) for n in ("_sources", "_rule", "_copy")
        )
        copies = _copy_count(F.col(rule_col), _sampling_hash(self.seed)).cast("int")
        return (
            documents.withColumn(sources_col, _source_pattern(documents))
            .join(F.broadcast(self.rules.toDF(sources_col, rule_col)), sources_col)
            .withColumn(copy_col, F.explode(F.array_repeat(F.lit(0), copies)))
            .drop(sources_col, rule_col, copy_col)
        )


def _filter_to_ranges(doc_sizes: DataFrame, ranges: DataFrame) -> DataFrame:
    in_range = (F.col("draw") >= F.col("low")) & (F.col("draw") < F.col("high"))
    return doc_sizes.join(F.broadcast(ranges), "sources").where(in_range)


def _narrow_ranges(doc_sizes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Narrow each hash range to the bucket where the cumulative size reaches ``need``.

    The returned ``need`` is the quota left to fill from that bucket.
    """
    n_buckets = F.least(F.ceil(F.col("n_rows") / _POOL), F.lit(_FAN_OUT))
    ranges = ranges.withColumn("n_parts", n_buckets).withColumn(
        "width", F.expr("(high - low + n_parts - 1) div n_parts")
    )
    buckets = (
        _filter_to_ranges(doc_sizes, ranges)
        .groupBy(*ranges.columns, F.expr("draw - (draw - low) % width").alias("part"))
        .agg(F.sum("size").alias("size"))
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("sources").orderBy("part")
    ) - F.col("size")
    return (
        buckets.withColumn("need", F.col("need") - preceding_size)
        .where(F.col("need").between(1, F.col("size")))
        .select(
            "sources",
            F.ceil(F.col("n_rows") / F.col("n_parts")).alias("n_rows"),
            "need",
            F.col("part").alias("low"),
            F.least(F.col("part") + F.col("width"), "high").alias("high"),
        )
    )


def _first_fit_selection(candidates: Column, need: Column) -> Column:
    """Greedily select documents that fit, then add one more if that gets closer to ``need``.

    Returns a struct of ``miss`` (absolute error in words), ``picked`` (selected sampling hashes)
    and ``smallest`` (the smallest document that did not fit).
    """

    def make_state(error: Column, selected: Column, smallest: Column) -> Column:
        return F.struct(
            error.alias("miss"), selected.alias("picked"), smallest.alias("smallest")
        )

    def add_document(acc: Column, document: Column) -> Column:
        selected = F.array_append(acc.picked, document.draw)
        return make_state(F.abs(acc.miss - document.size), selected, acc.smallest)

    def add_if_fits(acc: Column, document: Column) -> Column:
        smallest = F.when(acc.smallest.size <= document.size, acc.smallest).otherwise(
            document
        )
        skipped_state = make_state(acc.miss, acc.picked, smallest)
        return F.when(document.size > acc.miss, skipped_state).otherwise(
            add_document(acc, document)
        )

    def finish(acc: Column) -> Column:
        return F.when(
            acc.smallest.size < 2 * acc.miss, add_document(acc, acc.smallest)
        ).otherwise(acc)

    null_document = F.lit(None).cast("struct<draw: long, size: long>")
    return F.aggregate(
        candidates,
        make_state(need, F.array().cast("array<long>"), null_document),
        add_if_fits,
        finish,
    )


def _closest_fit_selection(candidates: Column, need: Column) -> Column:
    """Run first fit twice and return the sampling hashes of the selection closer to ``need``.

    The second run starts with the smallest document that did not fit in the first.
    """

    def retry(first_result: Column) -> Column:
        second_result = _first_fit_selection(
            F.array_union(F.array_compact(F.array(first_result.smallest)), candidates),
            need,
        )
        return F.least(first_result, second_result).picked

    return evaluate_once(_first_fit_selection(candidates, need), retry)


def _build_sampling_rules(
    doc_sizes: DataFrame, quotas: DataFrame, max_rows: int
) -> DataFrame:
    """Build one sampling rule per pattern.

    A document gets ``epochs`` copies, plus one if its hash is below ``low`` or in ``picked``.
    """
    ranges = quotas.where(F.col("need") > 0).select(
        "sources",
        "n_rows",
        "need",
        F.lit(0).cast("long").alias("low"),
        F.lit(_HASH_RANGE).alias("high"),
    )
    while max_rows > _POOL:
        ranges = checkpointed(_narrow_ranges(doc_sizes, ranges))
        max_rows = math.ceil(max_rows / _FAN_OUT)
    candidates = F.sort_array(F.collect_list(F.struct("draw", "size")))
    selections = (
        _filter_to_ranges(doc_sizes, ranges)
        .groupBy("sources", "low", "need", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("sources", "low", "need")
        .agg(_closest_fit_selection(candidates, F.col("need")).alias("picked"))
    )
    rule = F.struct(
        "epochs",
        F.coalesce("low", F.lit(0)).alias("low"),
        F.coalesce("picked", F.array()).alias("picked"),
    )
    rules = quotas.join(selections, "sources", "left").select(
        "sources", rule.alias("rule")
    )
    return checkpointed(rules)


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def plan_mixture(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    max_patterns: int = MAX_PATTERNS,
) -> Mixture:
    """Plan a mixture of ``share`` times the corpus word count.

    Each document is used at most ``max_epochs`` times. ``source`` holds a name or an array of
    names. ``weights`` maps names to weights, or is a callable that builds the mapping from the
    observed names, sorted with null last. Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed to other sources. A sampled word counts toward only one
    source, so overlapping sources may jointly miss their targets; ``Mixture.flow`` shows the
    shortfall. Documents are never split, and each pattern is within half a document of its flow.

    The flow is solved on the driver, so more than ``max_patterns`` patterns raises ``ValueError``.
    Sampling depends on the seed, ids and texts, and is independent of file layout.

    A null name is a valid source. Null or empty arrays and names without a weight are never
    sampled. Null and empty texts have size 0 and are sampled like any other. Rows with the same id
    and text are all counted and are sampled together. Other columns are ignored. Empty input
    returns an empty mixture.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(f"{NON_SPACE}+")), F.lit(0)
    ).cast("long")
    doc_sizes = checkpointed(
        documents.select(
            "doc_id", _source_pattern(documents), word_count, _sampling_hash(seed)
        ).toDF("doc_id", "sources", "size", "draw")
    )
    totals = (
        doc_sizes.groupBy("sources")
        .agg(F.sum("size"), F.count("*"))
        .take(max_patterns + 1)
    )
    if len(totals) > max_patterns:
        raise ValueError(f"The sources occur in more than {max_patterns} combinations")
    totals.sort(key=lambda row: [_source_sort_key(source) for source in row.sources])
    pattern_sizes = {tuple(sources): n_words for sources, n_words, _ in totals}
    source_sizes = Counter()
    for pattern, n_words in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, n_words))

    if callable(weights):
        weights = weights(sorted(source_sizes, key=_source_sort_key))
    if share < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("The share and the weights must not be negative")
    caps = {source: max_epochs * n_words for source, n_words in source_sizes.items()}
    targets = allocate_capped_targets(
        Fraction(share) * sum(pattern_sizes.values()), weights, caps
    )
    flow = min_cost_flow(
        pattern_sizes, {source: round(n) for source, n in targets.items()}, max_epochs
    )

    epoch_splits = [
        divmod(sum(flow[pattern].values()), n or 1)
        for pattern, n in pattern_sizes.items()
    ]
    n_rows = [row[2] for row in totals]
    quotas = {
        "sources": pa.array(list(pattern_sizes), pa.list_(pa.string())),
        "n_rows": pa.array(n_rows, pa.int64()),
        "epochs": pa.array([epochs for epochs, _ in epoch_splits], pa.int64()),
        "need": pa.array([remainder for _, remainder in epoch_splits], pa.int64()),
    }
    rules = _build_sampling_rules(
        doc_sizes,
        doc_sizes.sparkSession.createDataFrame(pa.table(quotas)),
        max([0, *n_rows]),
    )
    float_targets = {source: float(target) for source, target in targets.items()}
    return Mixture(dict(source_sizes), float_targets, flow, seed, doc_sizes, rules)
