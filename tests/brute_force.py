"""Brute-force reference implementations for verifying the distributed algorithms."""

from collections.abc import Iterable


def components(edges: Iterable[tuple], nodes: Iterable = ()) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def levenshtein(left: str, right: str) -> int:
    """Return the edit distance over code points; any result above 2 only means "more than 2"."""
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j + 1] + 1, row[-1] + 1, prev_row[j] + (a != b)))
        if min(row) > 2:
            return 3
    return row[-1]
