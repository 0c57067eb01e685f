"""Tests for MinHash near-duplicate grouping against all-pairs Jaccard similarity. Small tables are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.functions.arrays import flatten_list_array
from shelfrank.llm import queries, queries_sql
from shelfrank.llm.lsh_forest import (
    PATH_LEVELS,
    LSHForest,
    find_leaf_starts,
    neighbours,
)
from shelfrank.llm.minhash import minhash_groups
from shelfrank.llm.shingles import ShingleSets
from tests.comparing import assert_same_rows, run_sql
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    sort_rows,
    random_words,
    with_colliding_columns,
)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_near_duplicates(rows, min_percent=85):
    shingle_sets = [shingle_set(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and groups[i] is not groups[j]
            and 100 * len(a & b) >= min_percent * (len(a) + len(b) - len(a & b))
        ):
            groups[i] |= groups[j]
            for member in groups[j]:
                groups[member] = groups[i]
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return sort_rows(
        (i, len(shingles), root, i is not None and i == root)
        for (i, _), shingles, root in zip(rows, shingle_sets, min_ids)
    )


def edited(rng, words, n_edits):
    edit_positions = dict.fromkeys(rng.sample(range(len(words)), n_edits))
    return " ".join(
        f"x{rng.randrange(3)}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def test_matches_reference_on_edge_case_long_borderline_and_duplicate_rows(spark):
    rng = random.Random(0)
    long_doc = random_words(rng, 200_000)
    base = [f"b{i}" for i in range(104)]
    borderline = [
        base,
        base[:89],
        [f"c{i}" for i in range(104)],
        [f"c{i}" for i in range(88)],
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "TWO\twords",
        "a a a a a",
        "a " * 99,
        edited(rng, long_doc, 0),
        edited(rng, long_doc, 900),
    ]
    rows = [
        *enumerate([*texts, *map(" ".join, borderline)], -3),
        (None, "one"),
        (None, "alone"),
        (0, "other"),
    ]
    rows += rows[2:6]
    docs_df = with_colliding_columns(
        documents(spark, rows), "node", "digest", "kept", "mark"
    )
    assert collect_sorted(
        minhash_groups(docs_df, min_percent=85)
    ) == reference_near_duplicates(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert collect_sorted(
        minhash_groups(documents(spark, rows))
    ) == reference_near_duplicates(rows)


@pytest.mark.parametrize("block_shingles", [500_000, 3_000])
def test_no_false_negatives_in_dense_clusters_near_threshold(
    spark, tiny_limits, block_shingles
):
    rng = random.Random(1)
    base = random_words(rng, 120)
    passage = random_words(rng, 100)
    chain = random_words(rng, 400)
    texts = [edited(rng, base, rng.choice([2, 2, 3, 4])) for _ in range(350)] + [
        edited(rng, base, 9)
    ] * 60
    texts += [
        " ".join(passage + random_words(rng, rng.choice([8, 10, 40])))
        for _ in range(150)
    ]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 300, 6)]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    expected = reference_near_duplicates(rows)
    assert 100 < sum(is_kept for *_, is_kept in expected) < len(rows) - 150
    assert (
        collect_sorted(
            minhash_groups(
                documents(spark, rows), min_percent=85, block_shingles=block_shingles
            )
        )
        == expected
    )


def test_bucket_collision_rate_matches_theory():
    rng, forest = random.Random(2), LSHForest()
    passages = [random_words(rng, 104, 10**9) for _ in range(500)]
    texts = pa.array(
        [
            " ".join(words)
            for passage in passages
            for words in (passage[:97], passage[8:])
        ]
    )
    buckets = flatten_list_array(
        forest.labels(ShingleSets.of_texts(texts, 5).signatures(forest.n_hashes))[
            "regions"
        ]
    )
    left, right = buckets.reshape(-1, 2, forest.n_trees).transpose(1, 0, 2)
    n_collisions = (left == right).sum(axis=1)
    collision_prob = 0.85**forest.min_depth
    assert n_collisions.mean() == pytest.approx(
        forest.n_trees * collision_prob, rel=0.03
    )
    assert n_collisions.var() == pytest.approx(
        forest.n_trees * collision_prob * (1 - collision_prob), rel=0.2
    )
    assert forest.miss_probability(0.85) < 1e-7


def test_depth_increases_only_for_oversized_buckets():
    buckets = np.array([1, 1, 2, 2, 2, 2, 2, 2])
    first_levels = np.array([1, 2, 1, 1, 2, 2, 2, 3])
    paths = first_levels << 8 * (PATH_LEVELS - 1) | np.array([0, 0, 0, 1, 0, 0, 1, 0])
    assert find_leaf_starts(buckets, paths, leaf_size=2).tolist() == [
        0,
        0,
        2,
        2,
        4,
        4,
        6,
        7,
    ]


def test_neighbours_per_node_are_bounded_in_skewed_bucket(spark):
    nodes_df = spark.range(20_000).selectExpr(
        "id as node", "array(7L) as regions", "array(id % 5000) as paths"
    )
    neighbours_pdf = neighbours(nodes_df, LSHForest(n_trees=1)).toPandas()
    assert neighbours_pdf.crowded.all() and neighbours_pdf.node.nunique() == 20_000
    assert (
        neighbours_pdf.groupby("node").size().max() < LSHForest().leaf_size
        and neighbours_pdf.region_size.max() < 20_000
    )


def test_query_matches_sql(spark, medium_dir):
    expected = run_sql(queries_sql.MINHASH_NEAR_DUPLICATES_SQL, medium_dir)
    assert_same_rows(queries.minhash_near_copies(spark, medium_dir), expected)
