"""Exact top-k search by inner product, with a pivot table to avoid scoring (Mico, Oncina and Vidal, 1994).

Every vector's distances to a set of pivots are stored. By the triangle inequality a query is at least
``max |d(q, p) - d(x, p)|`` away from a candidate, and since ``2 q.x = |q|^2 + |x|^2 - d(q, x)^2`` that puts a
ceiling on their score. Candidates are scored from the highest ceiling down, until none can reach the k-th best.

The same holds for a whole cell, the vectors with one nearest pivot, by the ranges of their distances. A query searches
its own cell first, and is then sent only to the cells whose ceiling reaches its k-th best so far.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    floor,
    forall,
    format_string,
    lit,
    raise_error,
    transform,
    when,
    xxhash64,
)

from shelfrank.functions.arrays import flatten_list_array, lengths, matrix_to_list_array
from shelfrank.functions.numeric import is_finite
from shelfrank.operators.cells import CellAssignments, assign_cells
from shelfrank.operators.ordering import top_k
from shelfrank.operators.partitioning import n_pieces
from shelfrank.sources.scratch import materialize

# Relative error allowed for in distances, which are stored in single precision.
_ROUNDING_TOLERANCE = 2.0**-21

# A score beyond 64 bits travels as the nearest one within, with the sign of its ``excess``.
_MATCHES_DDL = "query_id bigint, vec_id bigint, score bigint, excess bigint"
_LEAST_SCORE = -(2**63)
_GREATEST_SCORE = 2**63 - 1


def quantize(vector: Column | str, scale: int) -> Column:
    """Each component times ``scale``, rounded down. They stay doubles, so no finite one is too large."""

    def whole(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled)).otherwise(scaled)

    return transform(vector, whole)


class CellRanges(NamedTuple):
    """For each filled cell its number, its least and greatest distance to every pivot, and its greatest square."""

    cells: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, n_pivots: int) -> "CellRanges":
        """Measure a pivot table. The result has a row per pivot at most."""
        extremes = (
            array(*(pick(col("distances")[i]) for i in range(n_pivots)))
            for pick in (F.min, F.max)
        )
        cells, *ranges, squares = (
            table.groupBy("cell").agg(*extremes, F.max("square")).toArrow().columns
        )
        return cls(
            cells.to_numpy(),
            *(flatten_list_array(one).reshape(-1, n_pivots) for one in ranges),
            squares.to_numpy(),
        )

    def reachable(self, queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The queries and the cells, other than their own, in which a score may reach their ``bar``."""
        distances = flatten_list_array(queries["distances"]).reshape(
            len(queries), 1, -1
        )
        with np.errstate(over="ignore", invalid="ignore"):
            gaps = np.maximum(self.nearest - distances, distances - self.farthest).max(
                axis=2
            )
            reach = self.farthest.max(axis=1) + distances.max(axis=2)
            ceilings = _ceilings(
                queries["square"].to_numpy()[:, None] + self.squares, gaps, reach
            )
        is_other = queries["cell"].to_numpy()[:, None] != self.cells
        rows, which = np.nonzero(is_other & (ceilings >= _bars(queries)[:, None]))
        return rows, self.cells[which]


@dataclass(frozen=True)
class PivotIndex:
    """Whole-number vectors (``id``, ``vector``) with their ``cell`` and ``distances`` to the rows of ``pivots``."""

    table: DataFrame
    pivots: np.ndarray
    ranges: CellRanges

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        id_column: str,
        vector: Column | str,
        n_pivots: int = 32,
        n_sampled: int = 2048,
    ) -> "PivotIndex":
        """Index every usable row. Pivots are far-apart vectors among ``n_sampled``; they only affect the cost.

        Components are integers, or doubles without a fraction and of any size. A row takes no part if its id or vector
        is null, or a component is null or not finite. Repeated rows count once. A shorter vector, even an empty one,
        continues with zeros. Other columns are ignored, and an empty table gives an index that finds nothing.
        """
        usable = materialize(_select_valid_vectors(rows, id_column, vector))
        sample = _matrix(
            usable.orderBy(xxhash64("id"), "id").limit(n_sampled).toArrow()["vector"]
        )
        pivots = _select_farthest_pivots(
            sample.clip(-(2**40), 2**40).astype(np.float64), n_pivots
        )
        table = materialize(_with_pivot_distances(usable, pivots))
        return cls(table, pivots, CellRanges.of(table, len(pivots)))

    def search(
        self,
        queries: DataFrame,
        id_column: str,
        vector: Column | str,
        k: int,
        skip_own_id: bool = True,
        block_cells: int = 2**20,
    ) -> DataFrame:
        """The ``k`` highest inner products of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

        Ties go to the smaller id, and a query with fewer candidates gets them all. Queries are usable by the rule of
        ``build``; those with one id share one list. Scores are exact at any size, and the job fails if one that it has
        to return does not fit 64 bits. A task holds about ``block_cells`` components of queries and of candidates.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        asked = materialize(
            _with_pivot_distances(
                _select_valid_vectors(queries, id_column, vector), self.pivots
            )
        )
        width = self.table.union(asked).agg(F.max(F.size("vector"))).first()[0] or 0
        block_size = n_pieces(block_cells, max(width, len(self.pivots)))
        in_own_cell = array("cell")

        def visit(visitors: DataFrame) -> DataFrame:
            visits = CellAssignments(
                visitors, self.table.withColumn("cells", in_own_cell)
            )
            return visits.search(
                partial(_search_tile, k, skip_own_id), _MATCHES_DDL, block_size
            )

        def best(matches: DataFrame) -> DataFrame:
            return top_k(
                matches, ["query_id"], [desc("excess"), desc("score"), "vec_id"], k
            )

        first = materialize(
            best(visit(asked.withColumns({"cells": in_own_cell, "bar": lit(-np.inf)})))
        )
        bars = first.filter(f"rank = {k:d} and excess >= 0").selectExpr(
            "query_id as id", "double(score) as bar"
        )
        barred = materialize(asked.join(bars, "id", "left"))
        further = visit(
            assign_cells(
                barred,
                self.ranges.reachable,
                n_pieces(block_cells, len(self.pivots) ** 2),
            )
        )
        too_large = format_string(
            "The score of %d and %d does not fit 64 bits", "query_id", "vec_id"
        )
        score = when(col("excess") == 0, col("score")).otherwise(raise_error(too_large))
        return best(first.drop("rank").union(further)).select(
            "query_id", "rank", "vec_id", score.alias("score")
        )


class Block:
    """Rows of a pivot table as matrices. ``n_scored`` counts the inner products that searches have needed."""

    def __init__(self, rows: pa.Table, width: int, exact_type: type):
        self.ids = rows["id"].to_numpy()
        self.squares = rows["square"].to_numpy()
        matrix = _matrix(rows["vector"], width)
        self.vectors = (
            np.frompyfunc(int, 1, 1)(matrix)
            if exact_type is object
            else matrix.astype(exact_type)
        )
        self.distances = (
            flatten_list_array(rows["distances"]).reshape(len(rows), -1).T.copy()
        )
        self.n_scored = 0
        self._score_type = object if exact_type is object else np.int64
        self._gaps, self._farthest = np.empty_like(self.distances), float(
            self.distances.max()
        )

    def best(
        self,
        queries: "Block",
        row: int,
        k: int,
        skip_own_id: bool,
        bar: float = -np.inf,
        among: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """One query's ``k`` best ids and scores that reach ``bar``, of all these vectors or those at ``among``."""
        ceilings = self._ceilings(queries.distances[:, row], queries.squares[row])
        among = np.arange(len(ceilings)) if among is None else among
        # The order is needed only between batches, which grow so that a long search takes few steps.
        batch_ends = [
            end for end in (2 * k * 4**step for step in range(16)) if end < len(among)
        ]
        order = (
            among[np.argpartition(-ceilings[among], batch_ends)]
            if batch_ends
            else among
        )
        ids = np.empty(0, np.int64)
        scores = np.empty(0, self._score_type)
        for batch in np.split(order, batch_ends):
            batch = batch[ceilings[batch] >= _float_lower_bound(bar)]
            if not len(batch):
                break
            if skip_own_id:
                batch = batch[self.ids[batch] != queries.ids[row]]
            self.n_scored += len(batch)
            found = (self.vectors.take(batch, axis=0) @ queries.vectors[row]).astype(
                self._score_type
            )
            ids = np.append(ids, self.ids[batch[found >= bar]])
            scores = np.append(scores, found[found >= bar])
            leading = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[leading], scores[leading]
            bar = int(scores[-1]) if len(scores) == k else bar
        return ids, scores

    def _ceilings(self, distances: np.ndarray, square: float) -> np.ndarray:
        with np.errstate(over="ignore", invalid="ignore"):
            np.abs(
                np.subtract(self.distances, distances[:, None], out=self._gaps),
                out=self._gaps,
            )
            return _ceilings(
                self.squares + square,
                self._gaps.max(axis=0),
                self._farthest + float(distances.max()),
            )


def _ceilings(
    squares: np.ndarray, gaps: np.ndarray, reach: np.ndarray | float
) -> np.ndarray:
    """Scores that pairs cannot exceed, rounding included, from the gaps between distances of up to ``reach``."""
    at_least = np.maximum(gaps.astype(np.float64) - _ROUNDING_TOLERANCE * reach, 0)
    ceilings = (squares * (1 + _ROUNDING_TOLERANCE) - at_least * at_least) / 2
    return np.where(np.isfinite(ceilings), ceilings, np.inf)


def _float_lower_bound(score: float) -> float:
    """A double that does not exceed a score of any size."""
    return (
        -np.inf
        if score < _LEAST_SCORE
        else np.nextafter(float(min(score, _GREATEST_SCORE)), -np.inf)
    )


def _bars(queries: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.nextafter(queries["bar"].fill_null(-np.inf).to_numpy(), -np.inf)


def _search_tile(
    k: int, skip_own_id: bool, asked: pa.Table, indexed: pa.Table
) -> pa.Table:
    """The cells of a tile are searched as one block, so that a query takes all their candidates in order of bound."""
    found = [np.empty((4, 0), np.int64)]
    if len(asked) and len(indexed):
        width = int(max(lengths(rows["vector"]).max() for rows in (asked, indexed)))
        largest = max(
            int(
                np.abs(flatten_list_array(rows["vector"]), dtype=np.float64).max(
                    initial=0
                )
            )
            for rows in (asked, indexed)
        )
        # Floating point is much faster, and exact as long as every partial sum fits its mantissa.
        n_bits = (width * largest**2).bit_length()
        exact_type = (
            np.float32
            if n_bits <= 24
            else np.float64 if n_bits <= 53 else np.int64 if n_bits < 63 else object
        )
        queries = Block(asked, width, exact_type)
        candidates = Block(indexed, width, exact_type)
        visited = asked["cells"].to_pylist()
        cell_of_candidate = indexed["cell"].to_numpy()
        for row, (query_id, bar) in enumerate(zip(queries.ids, _bars(asked).tolist())):
            among = np.flatnonzero(np.isin(cell_of_candidate, visited[row]))
            ids, scores = candidates.best(queries, row, k, skip_own_id, bar, among)
            fitting = scores.clip(_LEAST_SCORE, _GREATEST_SCORE)
            excess = np.sign(scores - fitting)
            found.append(
                np.stack([np.full(len(ids), query_id), ids, fitting, excess]).astype(
                    np.int64
                )
            )
    return pa.table(list(np.hstack(found)), ["query_id", "vec_id", "score", "excess"])


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector: Column | str
) -> DataFrame:
    chosen = rows.select(col(id_column).cast("bigint"), vector).toDF("id", "vector")
    kind = dict(chosen.dtypes)["vector"]
    if kind not in [
        "array<double>",
        *(f"array<{size}int>" for size in ("tiny", "small", "", "big")),
    ]:
        raise TypeError("Vectors must hold whole numbers; see quantize")
    is_usable = col("id").isNotNull() & forall(
        "vector", lambda component: is_finite(component.cast("double"))
    )
    whole = (
        chosen
        if kind == "array<double>"
        else chosen.withColumn("vector", col("vector").cast("array<bigint>"))
    )
    return whole.filter(is_usable).distinct()


def _with_pivot_distances(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    def measure(vectors: pa.Array) -> pa.Array:
        matrix = _matrix(vectors, pivots.shape[1]).astype(np.float64)
        if (matrix != np.floor(matrix)).any():
            raise ValueError("Vectors must hold whole numbers; see quantize")
        padded = np.pad(pivots, ((0, 0), (0, matrix.shape[1] - pivots.shape[1])))
        with np.errstate(over="ignore"):
            distances = np.column_stack(
                [np.linalg.norm(matrix - pivot, axis=1) for pivot in padded]
            ).astype(np.float32)
            columns = (
                matrix_to_list_array(distances),
                np.square(matrix).sum(axis=1),
                distances.argmin(axis=1).astype(np.int32),
            )
        return pa.StructArray.from_arrays(columns, ["distances", "square", "cell"])

    measured = arrow_udf(measure, "distances array<float>, square double, cell int")(
        "vector"
    )
    return rows.withColumn("measured", measured).select("id", "vector", "measured.*")


def _select_farthest_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """The origin, and then again and again the sampled vector that is farthest from all chosen so far."""
    pivots = [np.zeros(sample.shape[1])]
    to_nearest = np.linalg.norm(sample, axis=1)
    while len(pivots) < n_pivots and to_nearest.any():
        pivots.append(sample[to_nearest.argmax()])
        to_nearest = np.minimum(to_nearest, np.linalg.norm(sample - pivots[-1], axis=1))
    return np.array(pivots)


def _matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """The vectors as rows, filled up with zeros."""
    sizes = lengths(vectors)
    components = flatten_list_array(vectors)
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = components
    return matrix
