"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    A positive terminal capacity is an edge from the source; a negative one is an edge to the sink.
    ``edges`` are undirected ``(node, node, capacity)`` tuples. Ties are broken in favour of the
    cut with the fewest nodes on the source side.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        parents, path_ends = _find_augmenting_paths(supply, residual)
        if not path_ends:
            return [node in parents for node in range(len(supply))]
        for end in path_ends:
            path, start = [], end
            while parents[start] is not None:
                path.append((parents[start], start))
                start = parents[start]
            flow = min(supply[start], -supply[end], *[residual[u][v] for u, v in path])
            supply[start] -= flow
            supply[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow


def _find_augmenting_paths(
    supply: list[int], residual: list[dict[int, int]]
) -> tuple[dict, list[int]]:
    """Run BFS on the residual graph from the source, stopping at nodes adjacent to the sink."""
    frontier = [node for node, remaining in enumerate(supply) if remaining > 0]
    parents, path_ends = dict.fromkeys(frontier), []
    for node in frontier:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents:
                parents[neighbour] = node
                (path_ends if supply[neighbour] < 0 else frontier).append(neighbour)
    return parents, path_ends
