"""Test that each source is sampled close to its target size at minimum repetition cost."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    create_dataframe,
    with_extra_columns,
)
from tests.support import collect_sorted_tuples
from vergence.llm import mixture
from vergence.llm.flow import allocate_capped_targets, min_cost_flow
from vergence.llm.mixture import plan_mixture
from vergence.llm.queries import rotating_weights

PATTERNS = [("a",), ("a", "b"), ("b", "c"), ("c",), ("a", "b", "c")]


def documents(spark, rows, source_type="string"):
    return create_dataframe(
        spark, f"doc_id long, text string, source {source_type}", rows
    )


def count_sampled_by_pattern(plan):
    sampled_counts = Counter()
    for row in plan.allocation().collect():
        sampled_counts[tuple(row.sources)] += row.taken
    return sampled_counts


def test_redistributes_excess_from_capped_targets():
    caps = {"a": 30, "b": 330, "c": 900, "d": 900, "e": 9}
    targets = allocate_capped_targets(
        Fraction(900), {"a": 5, "b": 2, "c": 1, "d": 1}, caps
    )
    assert targets == {"a": 30, "b": 330, "c": 270, "d": 270, "e": 0}


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.sampled_from(PATTERNS), st.sampled_from([1, 2, 4]), min_size=1, max_size=3
    ),
    st.fixed_dictionaries({source: st.integers(0, 7) for source in "abc"}),
)
def test_min_cost_max_flow_matches_brute_force(sizes, quotas):
    def score_allocation(allocation):
        cost = sum(n * (n + 1) / sizes[pattern] for pattern, n in allocation.items())
        return sum(allocation.values()), -cost

    def is_feasible(allocation):
        subsets = [
            c for n in range(1, 4) for c in itertools.combinations(allocation, n)
        ]
        return all(
            sum(allocation[p] for p in subset)
            <= sum(quotas[s] for s in set().union(*subset))
            for subset in subsets
        )

    flow = min_cost_flow(sizes, quotas, max_epochs=2)
    candidates = itertools.product(*(range(2 * size + 1) for size in sizes.values()))
    feasible = filter(
        is_feasible, (dict(zip(sizes, amounts)) for amounts in candidates)
    )
    assert score_allocation({p: sum(flow[p].values()) for p in sizes}) == max(
        map(score_allocation, feasible)
    )
    assert all(sum(f.get(s, 0) for f in flow.values()) <= quotas[s] for s in quotas)


def test_assigns_shared_documents_to_source_needing_most_upsampling(spark):
    patterns = (
        [["web"]] * 20 + [["web", "maths"], ["maths", "web", "web"]] * 5 + [[], None]
    )
    rows = [(n, "word " * 16, sources) for n, sources in enumerate(patterns)]
    plan = plan_mixture(documents(spark, rows, "array<string>"), {"web": 1, "maths": 1})
    assert plan.flow == {
        (): {},
        ("maths", "web"): {"maths": 256, "web": 0},
        ("web",): {"web": 256},
    }
    assert count_sampled_by_pattern(plan) == {
        (): 0,
        ("maths", "web"): 256,
        ("web",): 256,
    }


def test_meets_targets_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(mixture, "_FAN_OUT", 5)
    rng = random.Random(1)
    sources = rng.choices(["a", "b", "hot", None], [1, 12, 30, 9], k=4000)
    rows = [
        (n, "w " * int(rng.paretovariate(1.5) * 20), s) for n, s in enumerate(sources)
    ]
    plan = plan_mixture(documents(spark, rows), rotating_weights)
    assert plan.targets["a"] == 3 * plan.source_sizes["a"]
    for (source,), n_sampled in count_sampled_by_pattern(plan).items():
        assert abs(n_sampled - plan.targets[source]) <= 30
    copy_counts = collect_sorted_tuples(plan.allocation(), "doc_id", "copies")
    assert {copies for _, copies in copy_counts} == {0, 1, 2, 3}
    shuffled_df = documents(spark, rows[::-1]).repartition(5)
    for seed in (0, 1):
        allocation_df = plan_mixture(
            shuffled_df, rotating_weights, seed=seed
        ).allocation()
        assert (
            collect_sorted_tuples(allocation_df, "doc_id", "copies") == copy_counts
        ) == (seed == 0)


def test_apply_replicates_full_rows_without_shuffle(spark):
    rows = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (7, "w " * 300_000, "long"),
        (8, "a b", None),
        (8, "a b", None),
        (None, "c", None),
    ]
    rows += [(9, "not wanted", "unweighted"), (10, "", "wordless")]
    extra_cols = ("_sources", "_rule", "_copy", "size")
    docs = with_extra_columns(documents(spark, rows), *extra_cols)
    plan = plan_mixture(docs, {"odd": 1, "long": 1, None: 1, "wordless": 1})
    mixed_df = plan.apply(docs)
    assert mixed_df.columns == docs.columns
    assert "hashpartitioning" not in get_physical_plan(mixed_df)
    copy_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert copy_counts == {**dict.fromkeys(range(6), 3), 7: 1, 8: 6, None: 3}


def test_handles_empty_table_and_rejects_too_many_patterns(spark):
    empty_df = documents(spark, [])
    plan = plan_mixture(empty_df, rotating_weights)
    assert plan.allocation().count() == plan.apply(empty_df).count() == 0
    with pytest.raises(ValueError, match="more than 1 combinations"):
        plan_mixture(
            documents(spark, [(1, "a", "x"), (2, "b", "y")]), {}, max_patterns=1
        )
