"""Near-duplicate clustering by Jaccard similarity of word shingles.

Documents with identical shingle sets are deduplicated into one *node*. An LSH forest generates candidate pairs of
nodes, each pair is verified against the full sets, and pairs left unresolved in dense regions are resolved exactly (see
``crowds``). There are no false positives, and a pair is missed only if its sets share no region; see
``LSHForest.miss_probability``. Text is shuffled only for nodes that have a neighbour.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from shelfrank.llm.components import connected_components, join_component_roots
from shelfrank.llm.crowds import link_dense_clusters, find_unresolved_members
from shelfrank.llm.lsh_forest import LABEL_COLUMNS_DDL, LSHForest, neighbours
from shelfrank.llm.rows import Columns, with_computed_columns
from shelfrank.llm.shingles import ShingleSets, meets_jaccard_threshold
from shelfrank.llm.sieve import Sieve
from shelfrank.operators.ordering import top_k
from shelfrank.operators.partitioning import find_hot_keys, salted_join
from shelfrank.sources.scratch import ScratchArea, materialize

# Candidates per node from dense regions. A few are enough to connect a near-duplicate cluster; ``crowds`` handles the rest.
MAX_DENSE_CANDIDATES = 3


def minhash_groups(
    docs: DataFrame,
    shingle: int = 5,
    min_percent: int = 80,
    forest: LSHForest = LSHForest(),
    id_column: str = "doc_id",
    text: str = "text",
    block_shingles: int = 500_000,
) -> DataFrame:
    """Cluster documents whose ``shingle``-word shingle sets have a Jaccard similarity of at least ``min_percent``%.

    Returns each row's id, ``n_shingles``, ``component_id`` (the minimum id in its connected component) and ``kept``
    (whether the row has that id). Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle`` words is a single shingle. Null or blank texts have no shingles and match nothing. Shingles are compared
    by 64-bit hash.

    Matching uses only the text, so duplicate rows get the same result, while rows that share only an id may not. A null
    id is never the minimum and is never kept. Each text is hashed in a single task, however long. Empty input returns
    no rows, and other columns are ignored. ``block_shingles`` limits the task size when comparing dense clusters.
    """
    if shingle < 1 or not 0 < min_percent <= 100:
        raise ValueError("shingle must be at least 1, and min_percent from 1 to 100")
    texts = docs.select(id_column, col(text).cast("string")).toDF("id", "text")
    with ScratchArea(docs.sparkSession) as scratch:
        sketch_fn = partial(_compute_sketches, shingle, forest)
        sketched = with_computed_columns(
            texts,
            sketch_fn,
            f"n_shingles bigint, digest binary, {LABEL_COLUMNS_DDL}",
            "text",
        )
        sketched = sketched.withColumns(
            {"mark": xxhash64("id", "text"), "node": monotonically_increasing_id()}
        )
        sketches = scratch.materialize(sketched.drop("text"))
        representative = F.min(struct("node", "id", "mark", "regions", "paths")).alias(
            "example"
        )
        deduplicated = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("id").alias("least_id"), representative)
        )
        nodes = scratch.materialize(
            deduplicated.select("digest", "least_id", "example.*")
        )

        neighbours_df = scratch.materialize(neighbours(nodes, forest))
        shingle_sets = scratch.materialize(
            _build_shingle_sets(neighbours_df, nodes, texts, shingle, scratch)
        )
        roots = connected_components(
            _verify_candidate_pairs(
                _select_candidate_pairs(neighbours_df), shingle_sets, min_percent
            )
        )
        unresolved = find_unresolved_members(
            neighbours_df.filter("crowded").select("region", "node").distinct(),
            roots,
            scratch,
        )
        if unresolved is not None:
            dense_edges = link_dense_clusters(
                unresolved.join(shingle_sets.hint("merge"), "node"),
                min_percent,
                block_shingles,
                scratch,
            )
            roots = connected_components(roots.union(dense_edges))
        return materialize(
            _assign_component_ids(sketches, nodes, roots, scratch)
        ).withColumnRenamed("id", id_column)


def _compute_sketches(shingle: int, forest: LSHForest, texts: pa.Array) -> Columns:
    sets = ShingleSets.of_texts(texts, shingle)
    return {
        "n_shingles": sets.sizes,
        "digest": sets.digests(),
        **forest.labels(sets.signatures(forest.n_hashes)),
    }


def _pack(shingle: int, texts: pa.Array) -> Columns:
    sets = ShingleSets.of_texts(texts, shingle)
    return {"n_shingles": sets.sizes, "shingles": sets.as_column()}


def _build_shingle_sets(
    neighbours_df: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    shingle: int,
    scratch: ScratchArea,
) -> DataFrame:
    """Compute ``shingles`` for each node in ``neighbours_df`` from the text of its representative row."""
    candidate_nodes = neighbours_df.select(
        explode(array("node", "other")).alias("node")
    ).distinct()
    lookup_keys = scratch.materialize(
        nodes.select("node", "id", "mark").join(candidate_nodes.hint("merge"), "node")
    )
    prefiltered = texts.withColumn("mark", xxhash64("id", "text")).filter(
        Sieve.of(lookup_keys, "mark").passes(col("mark"))
    )
    join_condition = (prefiltered["mark"] == lookup_keys["mark"]) & prefiltered[
        "id"
    ].eqNullSafe(lookup_keys["id"])
    node_texts = (
        prefiltered.dropDuplicates(["mark", "id"])
        .join(lookup_keys.hint("merge"), join_condition)
        .select("node", "text")
    )
    return with_computed_columns(
        node_texts,
        partial(_pack, shingle),
        "n_shingles bigint, shingles binary",
        "text",
    ).drop("text")


def _select_candidate_pairs(neighbours_df: DataFrame) -> DataFrame:
    """Select all pairs from sparse regions, plus a few per node from its largest dense regions."""
    neighbours_df = neighbours_df.filter("node != other")
    dense_pairs = top_k(
        neighbours_df.filter("crowded"),
        ["node"],
        [desc("region_size"), xxhash64("node", "other")],
        MAX_DENSE_CANDIDATES,
    )
    pairs = neighbours_df.filter("not crowded").unionByName(dense_pairs.drop("rank"))
    return pairs.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    ).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        left = ShingleSets.of_column(left)
        right = ShingleSets.of_column(right)
        return pa.array(
            meets_jaccard_threshold(
                left.paired_overlaps(right), left.sizes, right.sizes, min_percent
            )
        )

    shingle_sets = shingle_sets.select("node", "shingles").hint("merge")
    joined = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("other", "other_shingles"), "other"
    )
    return joined.filter(
        arrow_udf(is_near_duplicate, "boolean")("shingles", "other_shingles")
    ).select("node", "other")


def _assign_component_ids(
    sketches: DataFrame, nodes: DataFrame, roots: DataFrame, scratch: ScratchArea
) -> DataFrame:
    """Propagate each component's minimum id to its nodes, then to their rows. Both joins are salted to handle skew."""
    node_roots = scratch.materialize(
        join_component_roots(
            nodes.select("node", "digest", "least_id"), "node", roots, "root"
        )
    )
    min_ids = node_roots.groupBy("root").agg(F.min("least_id").alias("component_id"))
    component_ids = salted_join(
        node_roots, min_ids, "root", find_hot_keys(node_roots, ["root"]), "node"
    ).select("digest", "component_id")
    non_blank = sketches.filter("n_shingles > 0").select(
        "id", "n_shingles", "digest", "node"
    )
    clustered = salted_join(
        non_blank, component_ids, "digest", find_hot_keys(non_blank, ["digest"]), "node"
    )
    blank = sketches.filter("n_shingles = 0").select("id", "n_shingles", "id")
    labelled = clustered.select("id", "n_shingles", "component_id").union(blank)
    return labelled.withColumn(
        "kept", coalesce(col("id") == col("component_id"), lit(False))
    )
