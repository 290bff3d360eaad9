"""Plain Python reference implementations of the graph algorithms, for small inputs."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def vertices_of(pairs):
    return sorted({vertex for pair in pairs for vertex in pair[:2]})


def neighbor_sets(pairs):
    neighbors = defaultdict(set)
    for a, b in pairs:
        if a != b:
            neighbors[a].add(b)
            neighbors[b].add(a)
    return neighbors


def triangles_at(pairs):
    neighbors = neighbor_sets(pairs)
    return {
        vertex: sum(y in neighbors[x] for x, y in combinations(neighbors[vertex], 2))
        for vertex in vertices_of(pairs)
    }


def undirected_clustering(pairs):
    neighbors = neighbor_sets(pairs)
    return {
        vertex: 2
        * count
        / max(len(neighbors[vertex]) * (len(neighbors[vertex]) - 1), 1)
        for vertex, count in triangles_at(pairs).items()
    }


def vertices_within_radius(neighbors, vertex, radius):
    reached = {vertex}
    for _ in range(radius):
        expanded = reached.union(*(neighbors[member] for member in reached))
        if expanded == reached:
            break
        reached = expanded
    return reached


def propagated_labels(pairs, iterations):
    labels = {vertex: vertex for vertex in vertices_of(pairs)}
    for _ in range(iterations):
        votes = defaultdict(Counter)
        for a, b in set(pairs):
            if a != b:
                votes[a][labels[b]] += 1
                votes[b][labels[a]] += 1
        for vertex, counts in votes.items():
            labels[vertex] = min((-count, label) for label, count in counts.items())[1]
    return labels


def core(pairs, k):
    neighbors = neighbor_sets(pairs)
    remaining = set(neighbors)
    while low_degree := {
        vertex for vertex in remaining if len(neighbors[vertex] & remaining) < k
    }:
        remaining -= low_degree
    return {vertex: len(neighbors[vertex] & remaining) for vertex in remaining}


def truss(pairs, min_support):
    edges = {(min(pair), max(pair)) for pair in pairs if pair[0] != pair[1]}
    while True:
        neighbors = neighbor_sets(edges)
        support = {(a, b): len(neighbors[a] & neighbors[b]) for a, b in edges}
        edges = {edge for edge in edges if support[edge] >= min_support}
        if len(edges) == len(support):
            return support


def shortest_distances(edges, sources):
    """Run multi-source Bellman-Ford. Vertices reached through a negative cycle get -inf."""
    distances = {
        vertex: 0.0 if vertex in sources else np.inf for vertex in vertices_of(edges)
    }
    valid_edges = [
        edge for edge in edges if edge[2] is not None and np.isfinite(edge[2])
    ]
    for iteration in range(2 * len(distances) + 1):
        for src, dst, weight in valid_edges:
            if distances[src] + weight < distances[dst]:
                distances[dst] = (
                    distances[src] + weight if iteration < len(distances) else -np.inf
                )
    return distances


def simrank(pairs, iterations=10, decay=0.8, pin_diagonal=False):
    """Return the positive SimRank scores, keyed by vertex pair."""
    vertices = vertices_of(pairs)
    preds = {
        vertex: [src for src, dst in set(pairs) if dst == vertex] for vertex in vertices
    }
    scores = {(vertex, vertex): 1.0 for vertex in vertices}
    for _ in range(iterations):
        previous, scores = scores, {}
        for a in vertices:
            if pin_diagonal or any((i, i) in previous for i in preds[a]):
                scores[a, a] = 1.0
            for b in vertices:
                total = sum(previous.get((i, j), 0) for i in preds[a] for j in preds[b])
                if total and a != b:
                    scores[a, b] = decay * total / (len(preds[a]) * len(preds[b]))
    return scores


def simrank_matrix(pairs, iterations=10, decay=0.8):
    """Return a vertex-to-index map and the SimRank matrix (diagonal zeroed), for larger graphs."""
    vertex_index = {vertex: i for i, vertex in enumerate(vertices_of(pairs))}
    transition = np.zeros((len(vertex_index), len(vertex_index)))
    for src, dst in pairs:
        transition[vertex_index[dst], vertex_index[src]] = 1
    transition /= np.maximum(transition.sum(axis=1, keepdims=True), 1)
    scores = np.eye(len(vertex_index))
    for _ in range(iterations):
        diagonal = transition @ scores.diagonal() > 0
        scores = decay * transition @ scores @ transition.T
        np.fill_diagonal(scores, diagonal)
    np.fill_diagonal(scores, 0)
    return vertex_index, scores


def link_candidates(pairs, k):
    targets = defaultdict(set)
    for src, dst in pairs:
        targets[src].add(dst)
    ranked = []
    for src in list(targets):
        paths = Counter(dst for via in targets[src] for dst in targets[via])
        eligible = [
            (-n, dst)
            for dst, n in paths.items()
            if dst != src and dst not in targets[src]
        ]
        ranked += [
            (src, dst, -n, rank)
            for rank, (n, dst) in enumerate(sorted(eligible)[:k], 1)
        ]
    return sorted(ranked)


def modularity(pairs, community):
    edges = [(a, b) for a, b in set(pairs) if a != b]
    volumes = Counter(community[endpoint] for edge in edges for endpoint in edge)
    internal = sum(community[a] == community[b] for a, b in edges)
    return internal / len(edges) - sum(
        (v / (2 * len(edges))) ** 2 for v in volumes.values()
    )


def louvain(pairs):
    """Assign communities with sequential Louvain, visiting vertices in ascending order."""
    arcs = [arc for a, b in set(pairs) if a != b for arc in ((a, b), (b, a))]
    community = {vertex: vertex for vertex in vertices_of(pairs)}
    while True:
        neighbors = defaultdict(Counter)
        for a, b in arcs:
            neighbors[community[a]][community[b]] += 1
        labels = {node: node for node in sorted(neighbors)}
        volume = {node: neighbors[node].total() for node in neighbors}
        totals, moves, previous_moves = dict(volume), 0, None
        while moves != previous_moves:
            previous_moves = moves
            for node, current in labels.items():
                weights = Counter({current: 0})
                for neighbor, weight in neighbors[node].items():
                    weights[labels[neighbor]] += weight * (neighbor != node)
                totals[current] -= volume[node]
                best = max(
                    weights,
                    key=lambda c: weights[c] * len(arcs) - volume[node] * totals[c],
                )
                totals[best] += volume[node]
                labels[node], moves = best, moves + (best != current)
        if not moves:
            return community
        community = {
            vertex: labels.get(node, node) for vertex, node in community.items()
        }


def all_pairs_hop_counts(pairs):
    """Return the BFS hop count from each vertex to every vertex reachable from it."""
    targets, hops_by_source = defaultdict(set), {}
    for src, dst in pairs:
        targets[src].add(dst)
    for source in vertices_of(pairs):
        hops, frontier, depth = {}, {source}, 0
        while frontier:
            hops |= dict.fromkeys(frontier, depth)
            frontier = {
                dst for src in frontier for dst in targets[src] if dst not in hops
            }
            depth += 1
        hops_by_source[source] = hops
    return hops_by_source


def betweenness(pairs, isolated=()):
    """Compute betweenness centrality, counting shortest paths with adjacency matrix powers."""
    ids = sorted({*vertices_of(pairs), *isolated})
    n = len(ids)
    adjacency = np.zeros((n, n))
    adjacency[tuple(np.searchsorted(ids, pairs).T)] = 1
    paths, frontier, hops, length = (
        np.eye(n),
        np.eye(n),
        np.where(np.eye(n), 0, np.nan),
        0,
    )
    while (frontier := frontier @ adjacency * (paths == 0)).any():
        length += 1
        paths, hops[frontier > 0] = paths + frontier, length
    np.fill_diagonal(paths, 0)
    path_weights = 1 / np.maximum(paths, 1) / ((n - 1) * (n - 2))
    return {
        vertex: paths[:, v]
        @ (path_weights * (hops[:, [v]] + hops[v] == hops))
        @ paths[v]
        for v, vertex in enumerate(ids)
    }
