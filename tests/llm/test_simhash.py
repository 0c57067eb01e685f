"""Tests for SimHash fingerprints, Golay keys and near-duplicate groups against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfrank.llm import golay, queries
from shelfrank.llm.components import connected_components
from shelfrank.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from shelfrank.sources.literals import create_literal_df
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    sort_rows,
    random_words,
    read_parquet_rows,
    with_colliding_columns,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, min(1, len(words))))
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def reference_simhash_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    similar_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return [
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in reference_connected_components(
            fingerprints, similar_pairs
        ).items()
    ]


def full_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows, routing_keys = golay.compute_routing_keys(fingerprints)
    indices, keys = golay.expand_routing_keys(fingerprints[rows], routing_keys)
    return rows[indices], keys


def test_golay_words_have_one_or_six_neighbours():
    n_neighbours = (golay.neighbours(np.arange(2**11)) >= 0).sum(axis=1)
    assert np.bincount(n_neighbours).tolist() == [0, 1 + 23 + 253, 0, 0, 0, 0, 1771]


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_similar_fingerprints_always_share_a_key(distance):
    rng = np.random.default_rng(distance)
    left = rng.integers(-(2**63), 2**63, 10_000)
    right = left ^ (1 << rng.random((len(left), 64)).argsort(axis=1)[:, :distance]).sum(
        axis=1
    )
    packed_row_keys = [
        rows << 44 | keys for rows, keys in map(full_keys, (left, right))
    ]
    assert len(
        np.unique(np.intersect1d(*packed_row_keys, assume_unique=True) >> 44)
    ) == len(left)


def test_unrelated_fingerprints_rarely_collide():
    keys = np.sort(
        full_keys(np.random.default_rng(0).integers(-(2**63), 2**63, 10_000))[1]
    )
    assert (keys[1:] == keys[:-1]).sum() < 50


def test_skewed_cluster_components_match_all_pairs(spark):
    rng = random.Random(1)
    values = {
        sum(1 << bit for bit in rng.sample(range(63), rng.randrange(7)))
        for _ in range(500)
    }
    df = create_literal_df(spark, [(value,) for value in values], "fingerprint bigint")
    edges = link_similar_fingerprints(df, max_distance=4, bucket_rows=60).collect()
    similar_pairs = [
        (a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 4
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, similar_pairs)


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(i, i + 1) for i in range(200)]
        + [(1000, i) for i in range(700, 1300)]
        + [(-5, -5)]
    )
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(400)
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_literal_df(spark, edges, "node bigint, other bigint"), tile_links=1000
    )
    assert collect_sorted(components_df) == sort_rows(
        (node, root) for node, root in roots.items() if node != root
    )


def test_groups_match_reference_for_edge_case_long_and_edited_texts(spark):
    rng = random.Random(3)
    words = random_words(rng, 600)
    texts = [*EDGE_CASE_TEXTS, "ONE", " ".join(random_words(rng, 40_000))]
    for _ in range(40):
        words[rng.randrange(600)] = "edited"
        texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(-500, 500), 60), texts + texts[-5:]))
    actual = near_duplicate_groups(
        with_colliding_columns(documents(spark, rows), "fingerprint")
    ).collect()
    assert sort_rows(
        (doc_id, value % 2**64, root) for doc_id, value, root in actual
    ) == sort_rows(reference_simhash_groups(rows))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b"),
        (1, "A  b"),
        (None, "a b"),
        (3, "c"),
        (3, "c"),
        (3, "d"),
        (None, "e"),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(documents(spark, rows))
    ).select("doc_id", "text", "key")
    expected = [(1, "A  b"), (3, "c"), (3, "d"), (None, "e"), (4, None)]
    assert collect_sorted(deduplicated_df) == sort_rows(
        (*row, "key") for row in expected
    )


def test_handles_empty_input_and_rejects_large_max_distance(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="max_distance"):
        link_similar_fingerprints(
            spark.range(0).toDF("fingerprint"), max_distance=5, bucket_rows=10
        )


def test_query_matches_all_pairs(spark, medium_dir):
    expected = reference_simhash_groups(
        read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    )
    result = queries.simhash_groups(spark, medium_dir)
    assert result.columns == ["doc_id", "fingerprint", "component_id"]
    assert collect_sorted(result) == sort_rows(
        (doc_id, f"{value:016x}", root) for doc_id, value, root in expected
    )
