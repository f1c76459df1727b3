"""Allocate a word budget across sources and determine which documents supply the words.

Both steps use only totals per source and per membership pattern, which is the set of sources that
a document belongs to. Their cost is independent of the number of documents.
"""

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# The convex cost of repeating a pattern is piecewise linear, with this many segments per pass.
STEPS_PER_PASS = 4


def capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], budget: int
) -> dict[Source, Fraction]:
    """Allocate the budget by weight, redistributing any excess over a source's cap to the rest."""
    targets = dict.fromkeys(caps, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        targets[source] = min(
            Fraction(caps[source]),
            remaining_budget * positive_weights[source] / remaining_weight,
        )
        remaining_budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


class _FlowNetwork:
    """Tracks the flow from patterns to sources and each source's remaining quota."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.open = dict(quotas)
        self.inflow: dict[Source, Counter[Pattern]] = {
            source: Counter() for source in quotas
        }
        self._dead_ends: set[Source] = set()

    def _augmenting_path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find a path to an unfilled quota; later patterns divert flow from the previous source."""
        paths = {
            source: [(start, source)]
            for source in start
            if source not in self._dead_ends
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if self.open[source]:
                return paths[source]
            for pattern in +self.inflow[source]:
                for next_source in pattern:
                    if next_source not in paths and next_source not in self._dead_ends:
                        paths[next_source] = [*paths[source], (pattern, next_source)]
                        queue.append(next_source)
        self._dead_ends.update(paths)
        return []

    def offer(self, pattern: Pattern, num_words: int) -> None:
        """Route up to ``num_words`` from the pattern to sources with remaining quota."""
        while num_words and (path := self._augmenting_path(pattern)):
            reverse_edges = [
                (edge_pattern, source)
                for (_, source), (edge_pattern, _) in zip(path, path[1:])
            ]
            last_source = path[-1][1]
            bottleneck = min(
                num_words,
                self.open[last_source],
                *(self.inflow[s][edge_pattern] for edge_pattern, s in reverse_edges),
            )
            for edge_pattern, source in path:
                self.inflow[source][edge_pattern] += bottleneck
            for edge_pattern, source in reverse_edges:
                self.inflow[source][edge_pattern] -= bottleneck
            self.open[last_source] -= bottleneck
            num_words -= bottleneck


def min_cost_max_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, Counter[Pattern]]:
    """Compute how many words each source takes from each pattern, as a min-cost max-flow.

    Each step of each pass over a pattern is an edge that costs more per word than the previous
    step, and all other edges have zero cost. The successive shortest path algorithm therefore
    reduces to pushing the steps in order, rerouting earlier flow where that frees capacity.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_repeats * STEPS_PER_PASS):
        for pattern, size in sizes.items():
            step_start, step_end = (
                size * num_steps // STEPS_PER_PASS for num_steps in (step, step + 1)
            )
            network.offer(pattern, step_end - step_start)
    return {source: +inflow for source, inflow in network.inflow.items()}
