"""Connected components of an edge list, computed by contracting edges within each task until convergence."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    struct,
)

from shelfrank.llm.words import mix64
from shelfrank.operators.partitioning import bucket, by_tile, n_pieces, parallelism
from shelfrank.sources.scratch import ScratchArea, materialize

_CONTRACTED_DDL = "node bigint, other bigint, root bigint, node_tile int, other_tile int, is_own boolean, settled boolean"


def connected_components(edges: DataFrame, tile_links: int = 1_000_000) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    In each iteration, a tile receives all edges of the nodes it owns and replaces them with shortcuts to the smallest
    known node. Edges propagate that node as their root, and iteration stops when no tile finds a smaller one.
    To avoid skew at the root of a large component, a tile's nodes link to a local hub, and only hubs link to the root.
    """
    with ScratchArea(edges.sparkSession) as scratch:
        edges = scratch.materialize(
            edges.toDF("node", "other").withColumn("root", least("node", "other"))
        )
        n_edges = edges.count()
        n_tiles = max(parallelism(edges), n_pieces(n_edges, tile_links))
        # Hot nodes are unknown in the first iteration, so edges are distributed evenly and no tile owns a node.
        tiled_edges, can_terminate = (
            edges.withColumn("tile", bucket(struct("node", "other"), n_tiles)),
            False,
        )
        while True:
            # Each edge is replicated to two tiles in this iteration, as is each edge that replaces it in the next.
            n_next_tiles = max(parallelism(edges), n_pieces(4 * n_edges, tile_links))
            edges = scratch.materialize(
                _contract_tiles(tiled_edges, n_tiles, n_next_tiles)
            )
            n_edges, n_unconverged = edges.agg(
                count("*"), count_if(~col("settled"))
            ).first()
            if n_edges == 0 or can_terminate and n_unconverged == 0:
                return materialize(edges.filter("is_own").select("node", "root"))
            tiles = explode(array_distinct(array("node_tile", "other_tile")))
            tiled_edges, n_tiles, can_terminate = (
                edges.select("node", "other", "root", tiles.alias("tile")),
                n_next_tiles,
                True,
            )


def join_component_roots(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the root of each row's ``node_col``, given ``roots`` from ``connected_components``."""
    joined = df.join(roots.toDF(node_col, output_col).hint("merge"), node_col, "left")
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each ``left``/``right`` pair and return the updated labels (vectorized union-find).

    In both the input and the output, each index is labelled with the smallest index in its set.
    """
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def _contract_tiles(
    tiled_edges: DataFrame, n_tiles: int, n_next_tiles: int
) -> DataFrame:
    return by_tile(tiled_edges, n_tiles).applyInArrow(
        lambda edges: _contract_tile(edges, n_tiles, n_next_tiles), _CONTRACTED_DDL
    )


def _contract_tile(edges: pa.Table, n_tiles: int, n_next_tiles: int) -> pa.Table:
    node_ids = np.stack([edges[name].to_numpy() for name in ("node", "other", "root")])
    nodes, (node, other, previous_root) = np.unique(node_ids, return_inverse=True)
    indices = np.arange(len(nodes))
    root = merge_labels(indices, np.append(node, node), np.append(other, previous_root))
    tile = _assign_tiles(nodes, n_next_tiles)
    _, hubs, hub_index = np.unique(
        root * n_next_tiles + tile, return_index=True, return_inverse=True
    )
    parent = np.where(hubs[hub_index] == indices, root, hubs[hub_index])
    contracted = {
        "node": nodes,
        "other": nodes[parent],
        "root": nodes[root],
        "node_tile": tile,
        "other_tile": tile[parent],
        "is_own": _assign_tiles(nodes, n_tiles) == edges["tile"][0].as_py(),
        "settled": np.full(len(nodes), (root[node] == previous_root).all()),
    }
    return pa.table(contracted).filter(root != indices)


def _assign_tiles(nodes: np.ndarray, n_tiles: int) -> np.ndarray:
    return (mix64(nodes.view(np.uint64)) % np.uint64(n_tiles)).astype(np.int32)
