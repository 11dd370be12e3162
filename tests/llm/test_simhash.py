"""Test SimHash fingerprints, BK-trees and near-duplicate groups against reference implementations."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from depotflow.llm import bk_trees, frames, queries, simhash
from depotflow.operators.components import find_connected_components
from tests.compare import sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    prose,
    stored,
    create_text_df,
    add_conflicting_columns,
)


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups_of(fingerprints, radius=3):
    unvisited = set(fingerprints)
    while unvisited:
        group = frontier = {unvisited.pop()}
        while frontier := {
            b
            for a in frontier
            for b in unvisited
            if ((a ^ b) % 2**64).bit_count() <= radius
        }:
            group, unvisited = group | frontier, unvisited - frontier
        yield group


def deduplicate_brute_force(rows):
    doc_fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in rows
    ]
    for group in groups_of(fingerprint for _, fingerprint in doc_fingerprints):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from (
            (doc_id, fingerprint, min_doc_id) for doc_id, fingerprint in members
        )


def generate_clustered_fingerprints(count):
    """Generate clusters and chains of fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        parent = rng.choice(
            [fingerprints[0], fingerprints[-1], rng.choice(fingerprints)]
        )
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_search_returns_exactly_the_nodes_within_radius(radius):
    nodes = generate_clustered_fingerprints(200)
    roots = np.arange(len(nodes)) // 70 * 70
    levels = bk_trees.search(
        nodes, bk_trees.build_bk_trees(nodes, roots), nodes, roots, radius
    )
    members = list(zip(nodes.tolist(), roots))
    assert sorted(pair for level in levels for pair in zip(*level)) == sorted(
        (a, b)
        for a, root_a in members
        for b, root_b in members
        if root_a == root_b and ((a ^ b) % 2**64).bit_count() <= radius
    )


@pytest.mark.parametrize(
    ("radius", "tree_size", "broadcast_bytes"),
    [(3, 8, 0), (3, 2, 2**24), (2, 1024, 2**24)],
)
def test_connectivity_is_preserved_across_shards_and_trees(
    cluster_like, monkeypatch, radius, tree_size, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    nodes = generate_clustered_fingerprints(500).tolist()
    edges = simhash._find_similarity_edges(
        create_df(cluster_like, zip(nodes), "node long"), radius, tree_size
    )
    assert collect_rows(find_connected_components(edges)) == sorted(
        (node, min(group))
        for group in groups_of(nodes, radius)
        for node in group - {min(group)}
    )


def test_oversized_shard_is_split_on_remaining_bits(spark):
    shared_mask = simhash._to_bitmask(
        simhash._block_combinations(list(range(64)), 3, 2)[0]
    )
    nodes = np.random.default_rng(0).integers(-(2**63), 2**63, 3000) & ~shared_mask
    sharded_df = simhash._assign_shards(
        create_df(spark, zip(nodes.tolist()), "node long"), 3, 32
    )
    assert max(collect_rows(sharded_df, "count")) <= (32,)


def test_handles_edge_case_long_and_duplicate_texts(cluster_like):
    rng = random.Random(0)
    base_text = prose(rng, 400)
    long_text = prose(rng, 400_000)
    corpus = [
        *EDGE_CASE_TEXTS,
        *(text.upper() for text in EDGE_CASE_TEXTS[1:]),
        "a b c d",
        long_text,
        long_text[999:],
    ]
    corpus += [f"{base_text} {prose(rng, n % 9)}" for n in range(60)]
    rows = [
        *enumerate(corpus),
        (None, base_text),
        (None, "on its own"),
        (3, "another text"),
        (3, "one"),
    ]
    groups = simhash.find_near_duplicate_groups(
        add_conflicting_columns(create_text_df(cluster_like, rows), "node", "root")
    )
    assert sort_rows(
        (doc_id, fingerprint % 2**64, min_doc_id)
        for doc_id, fingerprint, min_doc_id in collect_rows(groups)
    ) == sort_rows(deduplicate_brute_force(rows))


def test_keeps_one_row_per_near_duplicate_group(spark):
    base_text = prose(random.Random(0), 2000)
    expected_rows = [
        (None, "no id"),
        (1, "twice"),
        (1, "same id"),
        (2, base_text),
        (5, None),
    ]
    duplicate_rows = [
        (None, "no id"),
        (1, "twice"),
        (3, base_text.upper()),
        (4, f"{base_text} x"),
        (None, base_text),
        (6, " "),
    ]
    docs = add_conflicting_columns(
        create_text_df(spark, duplicate_rows + expected_rows), "component_id"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected_rows)


def test_near_duplicates_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = deduplicate_brute_force(
        stored(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_rows(queries.near_duplicates(spark, sample_dir)) == sort_rows(
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in expected
    )
