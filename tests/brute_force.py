"""Brute-force reference implementations of the graph and basket algorithms."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def count_item_pairs(baskets):
    return Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )


def compute_centrality(baskets, damping=0.85):
    """Return each connected item's degree, strength and PageRank, using a dense linear solve for PageRank."""
    pair_counts = count_item_pairs(baskets)
    items = sorted({item for pair in pair_counts for item in pair})
    if not items:
        return {}
    index = {item: position for position, item in enumerate(items)}
    weights = np.zeros((len(items), len(items)))
    for (a, b), weight in pair_counts.items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = weight
    strength = weights.sum(axis=0)
    restart = np.full(len(items), (1 - damping) / len(items))
    scores = np.linalg.solve(np.eye(len(items)) - damping * weights / strength, restart)
    return dict(zip(items, zip((weights > 0).sum(axis=0), strength, scores)))


def find_connected_components(nodes, edges):
    """Return (node, smallest node in its component, component size) for each node."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for start in sorted(nodes):
        if start in labels:
            continue
        visited, frontier = {start}, {start}
        while frontier:
            frontier = set().union(*(neighbours[node] for node in frontier)) - visited
            visited |= frontier
        labels |= dict.fromkeys(visited, (start, len(visited)))
    return sorted((node, *label) for node, label in labels.items())
