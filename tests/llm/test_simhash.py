"""Test SimHash fingerprints against a bitwise reference, and pairs and clusters by brute force."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from matchlake.llm.queries import simhash_groups
from matchlake.llm.simhash import drop_near_duplicates, find_near_duplicates
from matchlake.llm.vantage import VantagePointTree, find_close_pairs, hamming_distance
from tests.builders import frame, read_records, collect_sorted_rows
from tests.llm.texts import (
    ascii_words,
    make_edge_case_records,
    documents,
    sort_records,
    generate_text,
)


def reference_fingerprint(text):
    words = ascii_words(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def reference_clusters(records):
    """Return each document's ID, fingerprint and the smallest ID in its connected component."""
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in records
    ]
    points = {point for _, point in fingerprints}
    components = find_connected_components(
        points, [(a, b) for a in points for b in points if (a ^ b).bit_count() <= 2]
    )

    def min_doc_id(component):
        return min(
            (n for n, point in fingerprints if point in component and n is not None),
            default=None,
        )

    return sort_records(
        (doc_id, point, min_doc_id(components[point])) for doc_id, point in fingerprints
    )


@pytest.fixture(scope="module")
def points():
    """Generate scattered points, chains of neighbors, and a dense cluster with a third of the points."""
    rng = random.Random(1)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(400):
        point = rng.getrandbits(64)
        for _ in range(5):
            fingerprints.add(point)
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    fingerprints |= {point ^ (mask << 27) for mask in range(1024)}
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


def find_pairs_within_radius(points, radius):
    a, b = np.nonzero(
        (hamming_distance(points[:, None], points) <= radius)
        & (points[:, None] < points)
    )
    return sorted(zip(points[a].tolist(), points[b].tolist()))


@pytest.mark.parametrize("radius, shard_size", [(0, 500), (2, 100), (3, 10**6)])
def test_finds_each_pair_within_radius_once(spark, points, radius, shard_size):
    df = frame(spark, "fingerprint BIGINT", zip(points.tolist()))
    actual = collect_sorted_rows(find_close_pairs(df, radius, shard_size=shard_size))
    assert sorted(tuple(sorted(pair)) for pair in actual) == find_pairs_within_radius(
        points, radius
    )


def test_spanning_edges_preserve_components_with_fewer_rows(spark, points):
    df = frame(spark, "fingerprint BIGINT", zip(points.tolist()))
    edges = collect_sorted_rows(find_close_pairs(df, 2, spanning=True))
    pairs = find_pairs_within_radius(points, 2)
    assert find_connected_components(
        points.tolist(), edges
    ) == find_connected_components(points.tolist(), pairs)
    assert len(edges) < len(pairs) / 5


def test_distance_bounds_prune_most_comparisons():
    points = np.unique(np.random.default_rng(0).integers(-(2**63), 2**63, 50_000))
    leaves = VantagePointTree(points, 64).deal(points, points[:0], 2)
    num_comparisons = sum(
        len(primary) * (len(primary) + len(replicas)) for _, primary, replicas in leaves
    )
    assert num_comparisons < 0.03 * len(points) ** 2


def test_deduplicates_edge_case_rows(awkward_docs):
    actual = collect_sorted_rows(
        find_near_duplicates(awkward_docs), "doc_id", "fingerprint", "component_id"
    )
    expected = reference_clusters(make_edge_case_records())
    assert (
        sort_records(
            (doc_id, point % 2**64, component_id)
            for doc_id, point, component_id in actual
        )
        == expected
    )

    deduplicated_df = drop_near_duplicates(awkward_docs)
    representatives = {
        (component_id, point)
        for doc_id, point, component_id in expected
        if doc_id == component_id
    }
    assert deduplicated_df.dtypes == awkward_docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_records(
        (doc_id,) for doc_id, _ in representatives
    )


def test_near_duplicates_share_a_component(spark):
    text = generate_text(3000, "original")
    docs = documents(
        spark, [generate_text(3000, "other"), text, text.upper(), f"{text} more"]
    )
    assert collect_sorted_rows(
        find_near_duplicates(docs), "doc_id", "component_id", "component_size"
    ) == [
        (0, 0, 1),
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
    ]


def test_handles_empty_input(no_docs):
    assert collect_sorted_rows(drop_near_duplicates(no_docs)) == []


def test_sample_corpus_matches_reference(spark, sample):
    expected = reference_clusters(
        [tuple(row.values()) for row in read_records(sample, "documents")]
    )
    assert collect_sorted_rows(simhash_groups(spark, sample)) == [
        (n, f"{h:016x}", c) for n, h, c in expected
    ]
