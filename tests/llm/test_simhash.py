"""Tests for SimHash, BK-trees and connected components against brute-force references."""

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fitloom.llm import simhash
from fitloom.llm.bk_trees import NUM_EDGE_KEYS, build_trees, search_trees
from fitloom.llm.components import connected_components
from fitloom.llm.queries import find_simhash_components
from fitloom.runtime import create_local_dataframe
from tests.llm.support import documents, random_words, read_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(members) for node, members in components.items()}


def pairs_within_radius(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    return np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius)


def near_duplicate_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    rng = np.random.default_rng(8)
    fingerprints = [0, *rng.integers(2**64, size=20, dtype=np.uint64).tolist()]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(1, 8), replace=False)
        )
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints)) * (rng.random() < 0.7)]
            ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_bk_trees_are_keyed_by_distance_and_find_all_neighbours():
    fingerprints = near_duplicate_fingerprints(900)
    offsets = np.array([0, 1, 200, len(fingerprints)])
    nodes, edges = build_trees(fingerprints, offsets)
    tree_ids = np.repeat(np.arange(3), np.diff(offsets))
    parents = nodes[offsets[tree_ids] + edges // NUM_EDGE_KEYS]
    assert sorted(nodes) == sorted(fingerprints)
    assert (np.bitwise_count(nodes ^ parents) == edges % NUM_EDGE_KEYS).all()

    batches = search_trees(nodes, edges, offsets, nodes, tree_ids, radius=4)
    actual = np.vstack([np.column_stack(batch) for batch in batches])
    expected = [
        [a, b]
        for a, b in pairs_within_radius(nodes, 4).tolist()
        if tree_ids[a] == tree_ids[b]
    ]
    assert sorted(actual.tolist()) == expected


@pytest.mark.parametrize(
    ("radius", "layout"),
    [
        (4, simhash.SearchConfig(shard_size=16)),
        (
            3,
            simhash.SearchConfig(
                bucket_size=0, max_buckets_per_row=20, broadcast_bytes=0
            ),
        ),
    ],
)
def test_edges_preserve_connectivity_across_search_configs(
    spark, radius, layout, many_partitions
):
    fingerprints = near_duplicate_fingerprints(1200)
    signed = fingerprints.view(np.int64)
    df = create_local_dataframe(
        spark, [(value,) for value in signed.tolist()], "fingerprint long"
    )
    edges = simhash.build_fingerprint_edges(df, radius, layout).collect()
    expected = reference_connected_components(
        signed.tolist(), signed[pairs_within_radius(fingerprints, radius)].tolist()
    )
    assert reference_connected_components(signed.tolist(), edges) == expected


def test_components_of_chain_and_star_graphs_across_many_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, -n) for n in range(2, 100)]
        + [(900, 901)] * 2
    )
    roots = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long"), 50
        ).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert reference_connected_components(roots, roots.items()) == expected
    assert len(set(roots.values())) == 3


def test_handles_edge_case_rows_and_keeps_one_document_per_group(spark):
    long_text = " ".join(random_words(1, 70_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "A\x0bb"),
        (4, "A\x0bb"),
        (None, "a b"),
        (5, "É b"),
    ]
    rows += [(6, "é\xa0b"), (7, long_text), (8, long_text + " end"), (9, "a b c d e")]
    docs = documents(spark, rows, "fingerprint", "key", "first")
    groups = simhash.find_near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [row.component_id for row in groups] == [4, 1, 1, 1, 4, 4, 5, 6, 7, 7, 9]
    assert all(
        row.fingerprint % 2**64 == reference_simhash(dict(rows)[row.doc_id])
        for row in groups
    )
    deduplicated = simhash.drop_near_duplicates(docs).orderBy("doc_id").collect()
    assert deduplicated == [
        (n, dict(rows)[n], *["extra"] * 3) for n in (1, 4, 5, 6, 7, 9)
    ]
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_stored_documents_match_brute_force(spark, learning_dir):
    rows = read_rows(learning_dir, "documents")
    ids = np.array([row["doc_id"] for row in rows])
    fingerprints = np.array([reference_simhash(row["text"]) for row in rows], np.uint64)
    roots = reference_connected_components(
        ids.tolist(), ids[pairs_within_radius(fingerprints, 4)].tolist()
    )
    expected = [
        (n, f"{value:016x}", roots[n])
        for n, value in zip(ids.tolist(), fingerprints.tolist())
    ]
    assert sorted(find_simhash_components(spark, learning_dir).collect()) == sorted(
        expected
    )
