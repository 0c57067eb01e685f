"""Cone index over dense vectors, for pruning whole clusters during search (Ram and Gray, 2012).

Each item is assigned to the cone with the nearest centroid by angle. A cone has an angular radius, so the angle from a
query to any member is at least its angle to the centroid minus that radius. Together with the members' norms, this
gives an upper bound on their scores. A query with a threshold (``bar``), a lower bound on its k-th best score, probes
only the cones whose upper bound reaches that threshold. Thresholds come from an initial probe of the nearest cones.

Outliers far from every centroid would widen a cone until it prunes nothing. They go to a final overflow cell instead,
so unclustered data falls back to a brute-force product in full-sized tiles. Centroids are fitted on a bounded sample.
They affect only performance, because radii and norms are computed over all items.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, count, xxhash64

from shelfrank.functions.arrays import (
    flatten_list_array,
    batch_slices,
    sparse_dense_matmul,
)
from shelfrank.functions.vectors import norm
from shelfrank.operators.cells import CellAssignments, assign_cells
from shelfrank.operators.partitioning import bucket, n_pieces
from shelfrank.sources.scratch import materialize

# Target items per cone (or a quarter of a block, if that is smaller), and the maximum number of cones.
CONE_ITEMS, MAX_CONES = 1_000, 4_096

# Items sampled per cone, and the maximum total number of vector elements in the sample.
SAMPLE_PER_CONE, SAMPLE_CELLS = 24, 2**23
KMEANS_ITERATIONS = 3

# Items at a larger angle than this from their nearest centroid go to the overflow cell.
MAX_RADIUS = np.pi / 3

# The initial probe covers up to this many nearest cones, stopping once it reaches the target items per cone.
MAX_INITIAL_CONES = 4

# Added to each radius to absorb floating-point error, which is largest for small angles.
ANGLE_TOLERANCE = 1e-6

_ANGLES_PER_BATCH = 1_000_000


class ConeStatistics(NamedTuple):
    """The centroids, plus the size, radius, and minimum and maximum norm of each cone, with the overflow cell last."""

    centres: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the item scores for each query and cell."""
        angles = np.arccos((_to_unit_vectors(queries) @ self.centres.T).clip(-1, 1))
        cosines = np.cos(
            np.maximum(
                np.pad(angles, ((0, 0), (0, 1))) - self.radius - ANGLE_TOLERANCE, 0
            )
        )
        return (
            np.linalg.norm(queries, axis=1)[:, None]
            * cosines
            * np.where(cosines > 0, self.longest, self.shortest)
        )


class ConeIndex:
    """A cone index over ``n_items`` dense item vectors."""

    def __init__(self, items: DataFrame, n_items: int, n_dims: int, block_size: int):
        self._cone_items = min(CONE_ITEMS, n_pieces(block_size, 4))
        n_cones = min(
            n_pieces(n_items, self._cone_items),
            MAX_CONES,
            n_pieces(SAMPLE_CELLS, SAMPLE_PER_CONE * n_dims),
        )
        downsampled = items.filter(
            bucket("id", n_items) < 2 * SAMPLE_PER_CONE * n_cones
        )
        sample = (
            downsampled.orderBy(xxhash64("id"), "id")
            .limit(SAMPLE_PER_CONE * n_cones)
            .toArrow()
        )
        centroids = fit_centroids(_to_unit_vectors(_matrix(sample["vector"])), n_cones)
        assign_udf = arrow_udf(
            lambda vectors: _assign_cones(centroids, vectors), "cone int, angle double"
        )
        indexed = materialize(
            items.withColumn("nearest", assign_udf("vector")).select(
                "id", "vector", "nearest.*"
            )
        )
        per_cone = indexed.withColumn("length", norm("vector")).groupBy("cone")
        stats = per_cone.agg(
            count("*"), F.max("angle"), F.min("length"), F.max("length")
        ).toArrow()
        cone, *columns = (column.to_numpy() for column in stats.columns)
        self._shapes = ConeStatistics(
            centroids,
            *(np.bincount(cone, column, len(centroids) + 1) for column in columns),
        )
        self._items = indexed.select("id", "vector", array("cone").alias("cells"))
        self._step = n_pieces(_ANGLES_PER_BATCH, len(centroids) + n_dims)

    def likely(self, queries: DataFrame) -> CellAssignments:
        """Assign each query to its nearest cones."""
        select_cells = partial(_find_nearest_cones, self._shapes, self._cone_items)
        return CellAssignments(
            assign_cells(queries, select_cells, self._step), self._items
        )

    def possible(self, queries: DataFrame) -> CellAssignments:
        """Assign each query to every cell whose items could reach its ``bar``, or to all items if that is null."""
        return CellAssignments(
            assign_cells(
                queries, partial(_find_candidate_cones, self._shapes), self._step
            ),
            self._items,
        )


def fit_centroids(unit_vectors: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run spherical k-means from well-separated seeds. Order the result so that similar centroids are adjacent."""
    rng = np.random.default_rng(0)
    seed_idx = [0]
    distances = np.full(len(unit_vectors), 2.0)
    while len(seed_idx) < n_centroids:
        distances = np.minimum(
            distances, (1 - unit_vectors @ unit_vectors[seed_idx[-1]]).clip(min=0)
        )
        # Strongly favour distant vectors. Unlike with farthest-point seeding, a few outliers cannot take every seed.
        seed_idx.append(np.argmax(distances**2 / rng.exponential(size=len(distances))))
    centroids = unit_vectors[seed_idx]
    for _ in range(KMEANS_ITERATIONS):
        labels = np.unique(
            _find_nearest_centroids(centroids, unit_vectors)[0], return_inverse=True
        )[1]
        centroids = _to_unit_vectors(
            sparse_dense_matmul(
                labels, np.arange(len(labels)), np.ones(len(labels)), unit_vectors
            )
        )

    order = [0]
    is_visited = np.zeros(len(centroids), bool)
    for _ in centroids[1:]:
        is_visited[order[-1]] = True
        order.append(
            np.argmax(np.where(is_visited, -2, centroids @ centroids[order[-1]]))
        )
    return centroids[order]


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_list_array(vectors).reshape(len(vectors), -1)


def _to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. A zero vector scores 0 in any direction, so it is mapped to the first basis vector."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(
        norms > 0, vectors / np.where(norms > 0, norms, 1), np.eye(1, vectors.shape[1])
    )


def _find_nearest_centroids(
    centroids: np.ndarray, unit_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    chunks = batch_slices(len(unit_vectors), _ANGLES_PER_BATCH // len(centroids))
    nearest = np.concatenate(
        [np.argmax(unit_vectors[chunk] @ centroids.T, axis=1) for chunk in chunks]
    )
    return nearest, np.arccos(np.vecdot(unit_vectors, centroids[nearest]).clip(-1, 1))


def _assign_cones(centroids: np.ndarray, vectors: pa.Array) -> pa.Array:
    cone, angle = _find_nearest_centroids(centroids, _to_unit_vectors(_matrix(vectors)))
    cone = np.where(angle > MAX_RADIUS, len(centroids), cone).astype(np.int32)
    return pa.StructArray.from_arrays([cone, angle], ["cone", "angle"])


def _find_nearest_cones(
    shapes: ConeStatistics, n_wanted: int, queries: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    similarities = np.where(
        shapes.size[:-1] > 0, _matrix(queries["vector"]) @ shapes.centres.T, -np.inf
    )
    n_nearest = min(MAX_INITIAL_CONES, len(shapes.centres))
    nearest = np.argpartition(-similarities, range(n_nearest), axis=1)[:, :n_nearest]
    row_idx, ranks = np.nonzero(
        np.cumsum(shapes.size[nearest], axis=1) - shapes.size[nearest] < n_wanted
    )
    return row_idx, nearest[row_idx, ranks]


def _find_candidate_cones(
    shapes: ConeStatistics, queries: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    thresholds = queries["bar"].fill_null(-np.inf).to_numpy()
    return np.nonzero(
        (shapes.ceilings(_matrix(queries["vector"])) >= thresholds[:, None])
        & (shapes.size > 0)
    )
