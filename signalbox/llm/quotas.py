"""Compute per-source quotas for a data mix and assign document capacity to fill them."""

import math
from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
# The sources that a document belongs to.
Pattern = tuple[Source, ...]

# Number of times a pattern's marginal cost per token increases in each epoch.
STEPS_PER_EPOCH = 16


def allocate_budget(
    budget: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Split a budget by weight, redistributing any excess over a source's limit to the others."""
    targets = dict.fromkeys(limits, 0.0)
    active_weights = {
        source: Fraction(weights[source]) for source in limits if weights.get(source)
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights,
        key=lambda source: Fraction(limits[source]) / active_weights[source],
    ):
        target = min(
            remaining_budget * active_weights[source] / remaining_weight,
            Fraction(limits[source]),
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: float
) -> dict[Source, dict[Pattern, int]]:
    """Compute a min-cost max-flow from patterns to the quotas of their sources.

    A pattern supplies up to ``max_epochs`` times its size at a convex cost: each repetition step
    costs more than the last, and routing is free. Shortest augmenting paths are therefore found by
    processing the steps in order and pushing as much flow as the residual network allows.
    """
    network = _FlowNetwork(quotas)
    allocated: Counter[Pattern] = Counter()
    for step in range(1, math.ceil(max_epochs * STEPS_PER_EPOCH) + 1):
        epochs = min(Fraction(step, STEPS_PER_EPOCH), Fraction(max_epochs))
        for pattern, size in sizes.items():
            allocated[pattern] += network.push(
                pattern, math.floor(size * epochs) - allocated[pattern]
            )
    return network.flows


class _FlowNetwork:
    def __init__(self, quotas: Mapping[Source, int]):
        self.flows: dict[Source, dict[Pattern, int]] = {source: {} for source in quotas}
        self._room = dict(quotas)
        # Sources that can never reach an unfilled quota again, so searches can skip them.
        self._closed: set[Source] = set()

    def push(self, pattern: Pattern, supply: int) -> int:
        """Push up to ``supply`` tokens, rerouting other patterns to free capacity as needed."""
        remaining = supply
        while remaining and (path := self._path_to_room(pattern)):
            target = path[0][0]
            residuals = [
                self.flows[old_source][edge_pattern]
                for _, edge_pattern, old_source in path[:-1]
            ]
            amount = min(remaining, self._room[target], *residuals)
            for new_source, edge_pattern, _ in path:
                self.flows[new_source][edge_pattern] = (
                    self.flows[new_source].get(edge_pattern, 0) + amount
                )
            for _, edge_pattern, old_source in path[:-1]:
                self.flows[old_source][edge_pattern] -= amount
                if not self.flows[old_source][edge_pattern]:
                    del self.flows[old_source][edge_pattern]
            self._room[target] -= amount
            remaining -= amount
        return supply - remaining

    def _path_to_room(self, pattern: Pattern) -> list[tuple[Source, Pattern, Source]]:
        """Find an augmenting path by breadth-first search, or return ``[]`` if none exists.

        Edges are ``(new source, pattern, old source)``, from an unfilled quota back to ``pattern``.
        """
        paths = {
            source: [(source, pattern, None)]
            for source in pattern
            if source not in self._closed
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if self._room[source]:
                return paths[source]
            for edge_pattern in self.flows[source]:
                for neighbour in edge_pattern:
                    if neighbour not in paths and neighbour not in self._closed:
                        paths[neighbour] = [
                            (neighbour, edge_pattern, source),
                            *paths[source],
                        ]
                        queue.append(neighbour)
        self._closed.update(paths)
        return []
