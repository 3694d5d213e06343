"""Reference implementation of connected components using depth-first search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots: dict[int, int] = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack.extend(neighbours[node])
    return roots
