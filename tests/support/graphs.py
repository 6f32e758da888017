"""Brute-force reference implementation of connected components."""

from collections.abc import Iterable


def connected_groups(edges: Iterable[Iterable]) -> set[frozenset]:
    """Return the connected components. Each edge may connect any number of nodes."""
    component_by_node: dict = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
