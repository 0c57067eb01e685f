"""Exact search for the edges that the forest's neighbour search misses in dense regions.

Most dense regions are a single group of near-duplicates and need no further work. Regions that still contain several
components are merged into dense clusters (the ``crowd`` column), since the same sets fall together in every tree. Each
cluster is ordered by component and split into blocks, and two blocks are compared in a task only if they contain
different components. A task returns a spanning forest of its edges rather than all similar pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, greatest, lit

from shelfrank.llm.components import (
    connected_components,
    merge_labels,
    join_component_roots,
)
from shelfrank.llm.shingles import ShingleSets, meets_jaccard_threshold
from shelfrank.operators.ordering import with_running_totals
from shelfrank.operators.partitioning import (
    bucket,
    by_tile,
    join_lookup,
    split_hot_keys,
)
from shelfrank.sources.scratch import ScratchArea

# Approximate maximum number of shingle sets per block, however small the sets are.
BLOCK_SETS = 1000


def find_unresolved_members(
    memberships: DataFrame, roots: DataFrame, scratch: ScratchArea
) -> DataFrame | None:
    """Return the nodes of regions that contain several components, or None if there are no such regions.

    ``memberships`` has ``region`` and ``node``. The result has ``node``, ``component`` and the cluster id ``crowd``.
    """
    labelled = scratch.materialize(
        join_component_roots(memberships, "node", roots, "component")
    )
    component_ranges = labelled.groupBy("region").agg(
        F.min("component").alias("least"), F.max("component").alias("greatest")
    )
    unresolved = scratch.materialize(
        join_lookup(
            labelled, component_ranges.filter("least < greatest"), "region"
        ).drop("region")
    )
    if unresolved.isEmpty():
        return None
    clusters = connected_components(
        unresolved.filter("component > least").select("component", "least").distinct()
    )
    return scratch.materialize(
        join_component_roots(
            unresolved.select("node", "component").distinct(),
            "component",
            clusters,
            "crowd",
        )
    )


def link_dense_clusters(
    members: DataFrame, min_percent: int, block_shingles: int, scratch: ScratchArea
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect all similar sets within each dense cluster.

    ``members`` is the output of ``find_unresolved_members`` with ``shingles`` and ``n_shingles`` added.
    """
    members = members.withColumn(
        "load", greatest("n_shingles", lit(block_shingles // BLOCK_SETS))
    )
    members = scratch.materialize(members)
    cluster_loads = members.groupBy("crowd").agg(F.sum("load").alias("load"))
    large_clusters = scratch.materialize(
        cluster_loads.filter(col("load") > 4 * block_shingles).select("crowd")
    )
    if not large_clusters.isEmpty():
        candidates = _filter_by_shingle_overlap(
            members.join(large_clusters, "crowd", "left_semi"), min_percent
        )
        members = scratch.materialize(
            members.join(large_clusters, "crowd", "left_anti").unionByName(candidates)
        )

    component_sizes = scratch.materialize(
        members.groupBy("crowd", "component").agg(F.sum("load").alias("size"))
    )
    spans = with_running_totals(
        split_hot_keys(component_sizes, "crowd"),
        ["crowd"],
        ["component"],
        {"end": col("size")},
    )
    spans = spans.filter("size < end_total").drop("crowd")

    def block_index_sql(position: str) -> str:
        return f"({position}) div {block_shingles:d}"

    positioned = join_lookup(members, spans, "component").withColumn(
        "offset", bucket("node", col("size"))
    )
    own_block = block_index_sql("end - size + offset")
    partner_blocks = f"sequence(0L, {block_index_sql('end - size')}), sequence({block_index_sql('end - 1')}, {block_index_sql('end_total - 1')})"
    tiles = positioned.selectExpr(
        "*", f"{own_block} as own", f"explode(array_union({partner_blocks})) as partner"
    ).selectExpr(
        "node",
        "shingles",
        "concat_ws('/', crowd, least(own, partner), greatest(own, partner)) as tile",
    )
    return by_tile(tiles, None).applyInArrow(
        lambda tile: _link_tile(tile, min_percent), "node bigint, other bigint"
    )


def _filter_by_shingle_overlap(members: DataFrame, min_percent: int) -> DataFrame:
    """Keep the members whose component shares enough shingles with all other components combined.

    This prunes, at linear cost, the many texts that cluster together only because they share a passage.
    """

    def unpack_shingles(packed: pa.Array) -> pa.Array:
        sets = ShingleSets.of_column(packed)
        return pa.ListArray.from_arrays(
            sets.bounds.astype(np.int32), sets.hashes.view(np.int64)
        )

    shingle = explode(arrow_udf(unpack_shingles, "array<bigint>")("shingles")).alias(
        "shingle"
    )
    component_shingles = members.select("component", shingle).distinct()
    exclusive_shingles = (
        component_shingles.groupBy("shingle")
        .agg(count("*").alias("n"), F.min("component").alias("component"))
        .filter("n = 1")
    )
    count_deltas = component_shingles.selectExpr("component", "1 as n").union(
        exclusive_shingles.selectExpr("component", "-1")
    )
    shared_counts = count_deltas.groupBy("component").agg(F.sum("n").alias("n_shared"))
    has_enough_overlap = 100 * col("n_shared") >= min_percent * col("n_shingles")
    return (
        join_lookup(members, shared_counts, "component")
        .filter(has_enough_overlap)
        .drop("n_shared")
    )


def _link_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    sets = ShingleSets.of_column(tile["shingles"].combine_chunks())
    nodes = tile["node"].to_numpy()
    adjacency = np.triu(
        meets_jaccard_threshold(
            sets.mutual_overlaps(), sets.sizes[:, None], sets.sizes, min_percent
        ),
        1,
    )
    indices = np.arange(len(nodes))
    roots = merge_labels(indices, *np.nonzero(adjacency))
    return pa.table({"node": nodes, "other": nodes[roots]}).filter(roots != indices)
