"""Minimum-cost binary labelling of a small graph's nodes using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def min_cut_labels(
    unary_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the node labels that minimize the sum of unary and pairwise costs.

    A positive score is the cost of labelling the node False (its capacity from the source). The
    magnitude of a negative score is the cost of labelling it True (its capacity to the sink). An
    edge ``(a, b, weight)`` costs ``weight`` if its endpoints have different labels. At maximum
    flow, the nodes reachable from the source in the residual graph are True, so ties resolve to
    False.
    """
    excess = list(unary_scores)
    residual = [{} for _ in unary_scores]
    for a, b, weight in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + weight

    while True:
        parents = {node: None for node, supply in enumerate(excess) if supply > 0}
        queue, sinks = deque(parents), []
        while queue:
            node = queue.popleft()
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    (sinks if excess[neighbour] < 0 else queue).append(neighbour)
        if not sinks:
            return [node in parents for node in range(len(excess))]

        for sink in sinks:
            path, source = [], sink
            while (parent := parents[source]) is not None:
                path.append((parent, source))
                source = parent
            flow = min(
                excess[source], -excess[sink], *(residual[a][b] for a, b in path)
            )
            excess[source] -= flow
            excess[sink] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
