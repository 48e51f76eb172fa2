"""In-memory reference graph algorithms on (actor, title) edges, used to verify the distributed implementations."""

from collections import defaultdict

import numpy as np

Node = tuple[str, str]
AdjacencyMap = dict[Node, set[Node]]


def build_adjacency_map(edges) -> AdjacencyMap:
    adjacency = defaultdict(set)
    for actor, title in edges:
        adjacency["Actor", actor].add(("Movie", title))
        adjacency["Movie", title].add(("Actor", actor))
    return dict(adjacency)


def find_costars(edges) -> dict[str, set[str]]:
    adjacency = build_adjacency_map(edges)
    return {
        name: {costar for movie in movies for _, costar in adjacency[movie]} - {name}
        for (node_type, name), movies in adjacency.items()
        if node_type == "Actor"
    }


def compute_core_numbers(adjacency: AdjacencyMap) -> dict[Node, int]:
    degrees = {node: len(neighbours) for node, neighbours in adjacency.items()}
    core_numbers, k = {}, 0
    while degrees:
        node = min(degrees, key=degrees.get)
        core_numbers[node] = k = max(k, degrees.pop(node))
        for neighbour in adjacency[node] & degrees.keys():
            degrees[neighbour] -= 1
    return core_numbers


def betweenness(adjacency: AdjacencyMap) -> dict[Node, float]:
    """Compute exact betweenness centrality with Brandes' algorithm, normalized by the number of ordered pairs."""
    num_nodes = len(adjacency)
    node_index = {node: index for index, node in enumerate(adjacency)}
    src, dst = np.array(
        [(node_index[u], node_index[v]) for u in adjacency for v in adjacency[u]]
    ).T
    centrality = np.zeros(num_nodes)
    for root in range(num_nodes):
        num_paths = np.zeros(num_nodes)
        dependency = np.zeros(num_nodes)
        levels = []
        num_paths[root] = 1
        while (
            frontier_edges := np.flatnonzero(
                (num_paths > 0)[src] & (num_paths == 0)[dst]
            )
        ).size:
            levels.append((src[frontier_edges], dst[frontier_edges]))
            num_paths += np.bincount(
                dst[frontier_edges], num_paths[src[frontier_edges]], num_nodes
            )
        for pred, succ in reversed(levels[1:]):
            dependency += np.bincount(
                pred,
                num_paths[pred] / num_paths[succ] * (1 + dependency[succ]),
                num_nodes,
            )
        centrality += dependency
    return dict(zip(adjacency, centrality / (num_nodes * (num_nodes - 1))))
