"""Brute-force reference implementations of the graph and similarity operators."""

import itertools
import os


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in sorted(nodes)}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def within(a, b, max_edits):
    """Return whether the Levenshtein distance between two strings is at most `max_edits`."""
    prefix_len = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    if a == b or max_edits == 0:
        return a == b
    return any(
        within(x, y, max_edits - 1) for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def close_pairs(texts):
    """Return (id, id, edit distance) for every pair of texts at most two edits apart."""
    return [
        (
            a,
            b,
            next(
                distance
                for distance in range(3)
                if within(texts[a], texts[b], distance)
            ),
        )
        for a, b in itertools.combinations(sorted(texts), 2)
        if within(texts[a], texts[b], 2)
    ]
