"""Approximate top-k search with an inverted file (IVF) index (Jegou, Douze and Schmid, 2011).

Items are clustered into cells around centroids, and a query is scored only against its nearest cells. The number
of cells grows with the square root of the item count. Centroids are fitted on all items and remain a DataFrame,
so finding the nearest centroids is itself a ``TopKSearch``. Returned scores are exact.

Cells share tiles (see ``cells``), so a query's vector and matches are shuffled once per tile rather than once per cell.
"""

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    inline,
    lit,
    percentile,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from shelfrank.functions.vectors import norm, unit_vector
from shelfrank.operators.cells import CellAssignments
from shelfrank.operators.nearest import TopKSearch
from shelfrank.operators.ordering import get_top_rows
from shelfrank.sources.scratch import materialize

logger = logging.getLogger(__name__)


class ApproxSearchParams(NamedTuple):
    """Parameters that trade off recall against cost in an approximate search.

    Each query probes ``n_probes`` cells. If unset, it is calibrated to reach ``target_recall`` against an exact search
    of ``calibration_queries`` sampled queries. The number of cells is ``cells_per_root`` times the square root of
    the item count, and centroids are refined for ``centre_rounds`` k-means iterations.
    """

    n_probes: int | None = None
    target_recall: float = 0.92
    calibration_queries: int = 256
    cells_per_root: float = 0.5
    centre_rounds: int = 2


def search_approximately(
    search: TopKSearch,
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame | None = None,
    effort: ApproxSearchParams = ApproxSearchParams(),
) -> DataFrame:
    """Approximate ``search.run``, with recall controlled by ``effort``."""
    n_cells = max(1, math.ceil(effort.cells_per_root * math.sqrt(items.count())))
    seeds = get_top_rows(_draw(items, n_cells), ["id"], n_cells).withColumn(
        "id", col("rank").cast("long") - 1
    )
    centroids = materialize(_to_unit_vectors(seeds.drop("rank")))
    for _ in range(effort.centre_rounds):
        centroids = materialize(
            _update_centroids(_assign_to_nearest_cell(items, centroids, search.n_dims))
        )
    assigned_items = materialize(
        _assign_to_nearest_cell(items, centroids, search.n_dims)
    )
    item_cells = assigned_items.selectExpr("id as match_id", "cell")

    n_probes = effort.n_probes
    if n_probes is None:
        sample_queries = materialize(_draw(queries, effort.calibration_queries))
        sample_exclusions = (
            None
            if excluded is None
            else excluded.join(sample_queries, "id", "left_semi")
        )
        ground_truth = (
            search.run(sample_queries, items, sample_exclusions)
            .join(item_cells, "match_id")
            .select("id", "cell")
        )
        probes = ground_truth.join(
            _find_nearest_cells(sample_queries, centroids, search.n_dims, n_cells),
            ["id", "cell"],
        )
        n_probes = (
            probes.agg(ceil(percentile("rank", effort.target_recall))).first()[0]
            or n_cells
        )
    logger.info("Each query visits %d of %d cells", n_probes, n_cells)

    probes = _find_nearest_cells(queries, centroids, search.n_dims, n_probes).groupBy(
        "id"
    )
    query_cells = materialize(
        probes.agg(sort_array(collect_list(col("cell").cast("int"))).alias("cells"))
    )
    indexed_items = assigned_items.withColumn(
        "cells", array(col("cell").cast("int"))
    ).drop("cell")
    return search.visit(
        CellAssignments(queries.join(query_cells, "id"), indexed_items), excluded
    )


def _draw(vectors: DataFrame, n: int) -> DataFrame:
    return vectors.orderBy(xxhash64("id", lit(n)), "id").limit(n)


def _find_nearest_cells(
    vectors: DataFrame, centroids: DataFrame, n_dims: int, k: int
) -> DataFrame:
    return (
        TopKSearch(n_dims, k)
        .run(vectors, centroids)
        .selectExpr("id", "rank", "match_id as cell")
    )


def _assign_to_nearest_cell(
    items: DataFrame, centroids: DataFrame, n_dims: int
) -> DataFrame:
    return items.join(
        _find_nearest_cells(items, centroids, n_dims, 1).drop("rank"), "id"
    )


def _update_centroids(assigned_items: DataFrame) -> DataFrame:
    """Run one spherical k-means update. Aggregating by cell and dimension avoids skew from large cells."""
    is_sparse = "indices" in assigned_items.columns
    entries = (
        inline(arrays_zip("indices", "vector")) if is_sparse else posexplode("vector")
    )
    terms = assigned_items.select("cell", entries.alias("index", "value"))
    sums = terms.groupBy("cell", "index").agg(F.sum("value").alias("sum"))
    centroids = sums.groupBy("cell").agg(
        sort_array(collect_list(struct("index", "sum"))).alias("entries")
    )
    centroids = centroids.selectExpr(
        "cell as id", "entries.index as indices", "entries.sum as vector"
    )
    return _to_unit_vectors(centroids if is_sparse else centroids.drop("indices"))


def _to_unit_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("vector", unit_vector("vector", norm("vector")))
