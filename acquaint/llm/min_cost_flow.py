"""Minimum-cost flow in a sparse network, using the successive shortest path algorithm."""

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass

Node = Hashable


@dataclass(eq=False)
class Arc:
    """A directed edge from ``tail`` to ``head`` with capacity ``room`` and per-unit ``cost``."""

    tail: Node
    head: Node
    room: int
    cost: int = 0


def find_min_cost_routes(
    arcs: Iterable[Arc], source: Node, sink: Node
) -> list[tuple[list[Node], int]]:
    """Compute the min-cost max flow from ``source`` to ``sink``, decomposed into routes.

    Each route is returned as (intermediate nodes, flow amount). Every cycle must have a positive
    cost. Each shortest-path search is followed by augmenting along all shortest paths, so a network
    with few distinct costs needs few searches.
    """
    forward_arcs = [Arc(arc.tail, arc.head, arc.room, arc.cost) for arc in arcs]
    backward_arcs = [Arc(arc.head, arc.tail, 0, -arc.cost) for arc in forward_arcs]
    reverse_arc = dict(zip(forward_arcs + backward_arcs, backward_arcs + forward_arcs))
    while sink in (distances := _compute_shortest_distances(reverse_arc, source)):
        admissible_arcs = [
            arc
            for arc in reverse_arc
            if arc.tail in distances
            and distances.get(arc.head) == _extend_distance(distances[arc.tail], arc)
        ]
        for path, amount in _augment_paths(admissible_arcs, source, sink):
            for arc in path:
                reverse_arc[arc].room += amount
    flows = [Arc(arc.tail, arc.head, reverse_arc[arc].room) for arc in forward_arcs]
    routes = _augment_paths(flows, source, sink)
    return [([arc.head for arc in path[:-1]], amount) for path, amount in routes]


def _extend_distance(distance: tuple[int, int], arc: Arc) -> tuple[int, int]:
    """Add ``arc`` to a (cost, hop count) distance. The hop count keeps shortest paths acyclic."""
    return distance[0] + arc.cost, distance[1] + 1


def _build_adjacency_list(arcs: Iterable[Arc]) -> dict[Node, deque[Arc]]:
    adjacency = defaultdict(deque)
    for arc in arcs:
        if arc.room:
            adjacency[arc.tail].append(arc)
    return adjacency


def _compute_shortest_distances(
    arcs: Iterable[Arc], source: Node
) -> dict[Node, tuple[int, int]]:
    """Run Bellman-Ford over the arcs with residual capacity, which may have negative costs."""
    adjacency = _build_adjacency_list(arcs)
    distances = {source: (0, 0)}
    updated_nodes = {source}
    while updated_nodes:
        frontier, updated_nodes = updated_nodes, set()
        for arc in (arc for node in frontier for arc in adjacency[node]):
            new_distance = _extend_distance(distances[arc.tail], arc)
            if arc.head not in distances or new_distance < distances[arc.head]:
                distances[arc.head] = new_distance
                updated_nodes.add(arc.head)
    return distances


def _augment_paths(
    arcs: Iterable[Arc], source: Node, sink: Node
) -> Iterator[tuple[list[Arc], int]]:
    """Yield the paths of a blocking flow in an acyclic graph, reducing arc capacities in place."""
    adjacency, path = _build_adjacency_list(arcs), []
    while path or adjacency[source]:
        node = path[-1].head if path else source
        if node == sink:
            bottleneck = min(arc.room for arc in path)
            for arc in path:
                arc.room -= bottleneck
                if not arc.room:
                    adjacency[arc.tail].popleft()
            yield path, bottleneck
            path = []
        elif adjacency[node]:
            path.append(adjacency[node][0])
        else:
            adjacency[path.pop().tail].popleft()
