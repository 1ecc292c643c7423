"""Minimum-cost binary labelling via graph cut (Greig et al., 1989), solved with Dinic's max-flow algorithm."""

from collections.abc import Iterable, Sequence


def min_cut_labels(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return labels that maximise the total gain of True nodes minus the weight of edges between different labels.

    A positive gain becomes a source-to-node capacity, and a negative gain a node-to-sink capacity. A node is True if
    it is reachable from the source in the final residual graph, so ties resolve to the labelling with the fewest
    True nodes.
    """
    source, sink = len(gains), len(gains) + 1
    network = _FlowNetwork(len(gains) + 2)
    for node, gain in enumerate(gains):
        if gain:
            network.connect(
                *((source, node) if gain > 0 else (node, sink)), abs(gain), 0
            )
    for u, v, weight in edges:
        network.connect(u, v, weight, weight)
    while (levels := network.levels_from(source))[sink] >= 0:
        network.saturate(source, sink, levels)
    return [level >= 0 for level in levels[:source]]


class _FlowNetwork:
    """Residual graph. Arcs are stored in pairs, so the reverse of ``arc`` is ``arc ^ 1``."""

    def __init__(self, n_nodes: int):
        self._arcs: list[list[int]] = [[] for _ in range(n_nodes)]
        self._heads: list[int] = []
        self._room: list[int] = []

    def connect(
        self, tail: int, head: int, capacity: int, reverse_capacity: int
    ) -> None:
        self._arcs[tail].append(len(self._heads))
        self._arcs[head].append(len(self._heads) + 1)
        self._heads += head, tail
        self._room += capacity, reverse_capacity

    def levels_from(self, source: int) -> list[int]:
        """Return each node's BFS distance from ``source`` in the residual graph, or -1 if unreachable."""
        levels, queue = [-1] * len(self._arcs), [source]
        levels[source] = 0
        for node in queue:
            for arc in self._arcs[node]:
                if self._room[arc] and levels[head := self._heads[arc]] < 0:
                    levels[head] = levels[node] + 1
                    queue.append(head)
        return levels

    def saturate(self, source: int, sink: int, levels: list[int]) -> None:
        """Push a blocking flow by augmenting along shortest paths until none remain."""
        heads, residual = self._heads, self._room
        pending_arcs = [list(arcs) for arcs in self._arcs]
        path = []
        while True:
            node = heads[path[-1]] if path else source
            if node == sink:
                bottleneck = min(residual[arc] for arc in path)
                for arc in path:
                    residual[arc] -= bottleneck
                    residual[arc ^ 1] += bottleneck
                del path[[residual[arc] for arc in path].index(0) :]
                continue
            arcs = pending_arcs[node]
            while arcs and not (
                residual[arcs[-1]] and levels[heads[arcs[-1]]] == levels[node] + 1
            ):
                arcs.pop()
            if arcs:
                path.append(arcs[-1])
            elif path:
                pending_arcs[heads[path.pop() ^ 1]].pop()
            else:
                return
