"""Allocate source quotas and fill them from overlapping document pools using min-cost flow.

These functions operate on totals per source or per membership pattern, never on documents.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

type Source = str | None
type Pattern = tuple[Source, ...]

# Number of cost steps per epoch over a pattern. The cost per word increases after each step.
STEPS_PER_EPOCH = 16


def allocate_capped_targets(
    total: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others."""
    targets = dict.fromkeys(caps, Fraction(0))
    active_weights = {
        source: Fraction(weights[source]) for source in caps if weights.get(source)
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        targets[source] = min(
            Fraction(caps[source]), total * active_weights[source] / remaining_weight
        )
        total -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


class _FlowNetwork:
    """Tracks the current flow from patterns to sources and each source's remaining quota."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.inflow: dict[Source, Counter[Pattern]] = defaultdict(Counter)
        self._open = dict(quotas)
        self._dead_ends: set[Source] = set()

    def _path(self, pattern: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path to a source with remaining quota, using breadth-first search.

        Each arc after the first reroutes its pattern's flow away from the previous arc's source.
        """
        visited = set(pattern)
        paths = deque(
            [(pattern, source)] for source in pattern if source not in self._dead_ends
        )
        while paths:
            path = paths.popleft()
            last_source = path[-1][1]
            if self._open[last_source]:
                return path
            for upstream in self.inflow[last_source]:
                for source in upstream:
                    if source not in visited and source not in self._dead_ends:
                        visited.add(source)
                        paths.append([*path, (upstream, source)])
        self._dead_ends |= visited
        return []

    def push(self, pattern: Pattern, amount: int) -> None:
        """Push up to ``amount`` more flow from a pattern, rerouting other patterns as needed."""
        while amount and (path := self._path(pattern)):
            reverse_arcs = [
                (upstream, source) for (_, source), (upstream, _) in zip(path, path[1:])
            ]
            last_source = path[-1][1]
            bottleneck = min(
                amount,
                self._open[last_source],
                *(self.inflow[s][p] for p, s in reverse_arcs),
            )
            for upstream, source in path:
                self.inflow[source][upstream] += bottleneck
            for upstream, source in reverse_arcs:
                self.inflow[source][upstream] -= bottleneck
                if not self.inflow[source][upstream]:
                    del self.inflow[source][upstream]
            self._open[last_source] -= bottleneck
            amount -= bottleneck


def min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the word count each pattern supplies to each of its sources, by min-cost max-flow.

    A pattern's cost is convex and piecewise linear in how often its words are repeated. Its linear
    segments are the only arcs with a cost, so the successive shortest path algorithm reduces to
    filling them in order of increasing cost.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_epochs * STEPS_PER_EPOCH):
        for pattern, size in sizes.items():
            step_start, step_end = (
                size * n // STEPS_PER_EPOCH for n in (step, step + 1)
            )
            network.push(pattern, step_end - step_start)
    return {p: {source: network.inflow[source][p] for source in p} for p in sizes}
