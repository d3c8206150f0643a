"""Allocate document pools to quotas using min-cost flow with a convex repetition cost.

The network has one node per document pool and one per quota, so its size is independent of the
number of documents. Each pool is supplied through a series of arcs of increasing cost and sends
flow to its quotas at zero cost. The primal-dual method solves one maximum flow per cost level,
cheapest first, using blocking flows (Dinic's algorithm).
"""

from collections import deque
from collections.abc import Sequence
from math import ceil, floor

_ORIGIN, _SINK = 0, 1


def allocate_quotas(
    pool_sizes: Sequence[int],
    memberships: Sequence[Sequence[int]],
    quotas: Sequence[int],
    max_repeats: float,
    steps_per_repeat: int = 8,
) -> list[dict[int, int]]:
    """Return the amount each pool allocates to the quota indices listed in its ``memberships``.

    Quotas are filled as far as possible, with each pool supplying at most ``max_repeats`` times its
    size. The n-th ``1 / steps_per_repeat`` of a pool's size costs n per unit, so no pool is
    repeated while a less-used pool could replace it, even through a chain of quotas.
    """
    quota_offset = 2 + len(pool_sizes)
    network = _ResidualNetwork(quota_offset + len(quotas))
    supply_arcs = [
        network.add_arc(_ORIGIN, 2 + pool, 0) for pool in range(len(pool_sizes))
    ]
    allocation_arcs = [
        {
            quota: network.add_arc(2 + pool, quota_offset + quota, quotas[quota])
            for quota in quota_ids
        }
        for pool, quota_ids in enumerate(memberships)
    ]
    for quota, amount in enumerate(quotas):
        network.add_arc(quota_offset + quota, _SINK, amount)
    for cost in range(1, ceil(max_repeats * steps_per_repeat) + 1):
        for supply_arc, size in zip(supply_arcs, pool_sizes):
            capacity = min(size * cost // steps_per_repeat, floor(size * max_repeats))
            network.room[supply_arc] = capacity - network.flow(supply_arc)
        network.saturate()
    return [
        {quota: network.flow(arc) for quota, arc in arcs.items() if network.flow(arc)}
        for arcs in allocation_arcs
    ]


class _ResidualNetwork:
    """A residual network, with each arc's residual capacity stored in ``room``.

    Arcs are added in pairs, so ``arc ^ 1`` is the reverse arc.
    """

    def __init__(self, n_nodes: int):
        self.room: list[int] = []
        self._head: list[int] = []
        self._leaving: list[list[int]] = [[] for _ in range(n_nodes)]

    def add_arc(self, tail: int, head: int, capacity: int) -> int:
        arc = len(self.room)
        self._leaving[tail].append(arc)
        self._leaving[head].append(arc ^ 1)
        self._head += [head, tail]
        self.room += [capacity, 0]
        return arc

    def flow(self, arc: int) -> int:
        return self.room[arc ^ 1]

    def saturate(self) -> None:
        """Push flow until no augmenting path from the origin to the sink remains."""
        while _SINK in (levels := self._depths()):
            level_graph = {
                node: [
                    a
                    for a in self._leaving[node]
                    if levels.get(self._head[a]) == level + 1
                ]
                for node, level in levels.items()
            }
            while path := self._next_path(level_graph):
                bottleneck = min(self.room[arc] for arc in path)
                for arc in path:
                    self.room[arc] -= bottleneck
                    self.room[arc ^ 1] += bottleneck

    def _depths(self) -> dict[int, int]:
        levels, queue = {_ORIGIN: 0}, deque([_ORIGIN])
        while queue:
            node = queue.popleft()
            for arc in self._leaving[node]:
                if self.room[arc] and self._head[arc] not in levels:
                    levels[self._head[arc]] = levels[node] + 1
                    queue.append(self._head[arc])
        return levels

    def _next_path(self, level_graph: dict[int, list[int]]) -> list[int]:
        """Return a shortest augmenting path, or an empty list if there is none.

        Saturated arcs and dead ends are removed from ``level_graph`` in place.
        """
        path, node = [], _ORIGIN
        while node != _SINK:
            arcs = level_graph[node]
            if arcs and self.room[arcs[-1]]:
                path.append(arcs[-1])
                node = self._head[arcs[-1]]
            elif arcs:
                arcs.pop()
            elif path:
                node = self._head[path.pop() ^ 1]
                level_graph[node].pop()
            else:
                break
        return path
