"""Compute the top right singular vectors of a sharded sparse matrix A, as eigenvectors of A'A.

Uses Chebyshev-filtered subspace iteration (Zhou and Saad, 2007): a random basis X is multiplied
by a polynomial in A'A that damps the unwanted part of the spectrum, then rotated onto its Ritz
vectors, until the Ritz values converge. The basis stays distributed across the shards throughout. Only two
small square matrices are ever collected to the driver.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.functions.arrays import seeded_normal_vectors, sparse_dense_matmul
from shelfrank.operators.shards import (
    ROW_DDL,
    Shard,
    ShardedRatings,
    Vectors,
    ShardFunction,
    to_vector_rows,
    iter_messages,
)
from shelfrank.sources.scratch import ScratchArea

logger = logging.getLogger(__name__)

# Maximum passes between two rotations, and maximum amplification before rounding error degrades the basis.
MAX_DEGREE = 3
MAX_AMPLIFICATION = 1e7

# The basis is shuffled as float32 while the ratio of its largest to its smallest eigenvalue is below this.
SINGLE_PRECISION_SPREAD = 1e4

# Safety factor applied to error estimates before they are compared with the tolerance.
ERROR_MARGIN = 5


class NotConvergedError(RuntimeError):
    """Raised when an iteration reaches its maximum number of passes without meeting the tolerance."""


class Ritz(NamedTuple):
    """Rayleigh-Ritz approximations for a basis X, largest first. X @ rotation has orthonormal columns."""

    values: np.ndarray
    rotation: np.ndarray
    user_sums: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray, width: int) -> "Ritz":
        """Solve the projected eigenproblem from the output of ``_compute_moments`` summed over all shards."""
        gram, projected, user_sums = np.split(
            moments.reshape(-1, width), [width, 2 * width]
        )
        inv_norms = 1 / np.sqrt(np.diag(gram))
        gram_eigvals, gram_eigvecs = np.linalg.eigh(
            gram * np.outer(inv_norms, inv_norms)
        )
        whitening = (
            inv_norms[:, None]
            * gram_eigvecs
            / np.sqrt(gram_eigvals.clip(min=np.finfo(float).eps * gram_eigvals[-1]))
        )
        eigvals, eigvecs = np.linalg.eigh(whitening.T @ projected @ whitening)
        rotation = whitening @ eigvecs[:, ::-1]
        return cls(eigvals[::-1].clip(min=0), rotation, user_sums[0] @ rotation)

    @property
    def cutoff(self) -> float:
        """Upper bound of the damped interval. Kept positive so that a rank-deficient basis does not collapse."""
        return max(self.values[-1], self.values[0] / MAX_AMPLIFICATION) or 1.0

    @property
    def sufficient_dtype(self) -> type:
        """The dtype to shuffle in. float32 halves the shuffle size and suffices unless the values span a wide range."""
        return (
            np.float32
            if self.values[0] < SINGLE_PRECISION_SPREAD * self.values[-1]
            else np.float64
        )

    def filter_roots(self) -> np.ndarray:
        """Return the roots of the Chebyshev polynomial of the highest safe degree over the damped interval."""
        growth_rate = math.acosh(max(1.0, 2 * self.values[0] / self.cutoff - 1))
        safe_degrees = [
            d
            for d in range(2, MAX_DEGREE + 1)
            if math.cosh(d * growth_rate) <= MAX_AMPLIFICATION
        ]
        degree = max(safe_degrees, default=1)
        nodes = np.cos(np.pi * (np.arange(degree) + 0.5) / degree)
        # Books with one or two users have eigenvalues near 0. A root there keeps noise out of their low-norm
        # vectors, but would zero out the extra columns of a rank-deficient basis.
        lower_bound = nodes[-1] if degree > 1 and self.values[-1] == self.cutoff else -1
        return self.cutoff * (nodes - lower_bound) / (1 - lower_bound)

    def remaining_errors(self, previous: "Ritz", roots: np.ndarray) -> np.ndarray:
        """Estimate the error of each Ritz value from how much the last filter changed it.

        The filter amplifies each value relative to the damped ones by some gain, which reduces its error by
        the square of that gain. The cutoff tends to be too low, so the gain is overestimated.
        """
        gains = np.prod(
            (self.values[:, None] - roots)
            / (max(self.cutoff, previous.cutoff) - roots),
            axis=1,
        )
        return (
            ERROR_MARGIN
            * np.abs(self.values - previous.values)
            / np.maximum(1.0, gains**2 - 1)
        )


class SubspaceIteration:
    """Distributed subspace iteration. The basis is initially random, then the book ``sums`` times ``rotation``."""

    def __init__(
        self, shards: ShardedRatings, scratch: ScratchArea, width: int, seed: int
    ):
        self.shards = shards
        self.scratch = scratch
        self.width = width
        self.seed = seed
        self.sums: DataFrame | None = None
        self.rotation: np.ndarray | None = None

    def converge(self, k: int, tolerance: float, max_passes: int) -> Ritz:
        """Filter and rotate until the top ``k`` Ritz values converge, or raise ``NotConvergedError``."""
        # The small negative root keeps the columns independent when A has a lower rank than the basis.
        ritz = self._improve([-1.0], scale=1.0, dtype=np.float64)
        n_passes = 1
        while True:
            roots = ritz.filter_roots()
            previous = ritz
            ritz = self._improve(roots, ritz.cutoff, ritz.sufficient_dtype)
            n_passes += len(roots)
            noise_floor = ritz.values[0] / MAX_AMPLIFICATION**2
            if np.all(
                ritz.remaining_errors(previous, roots)[:k]
                <= tolerance * ritz.values[:k] + noise_floor
            ):
                logger.info("The SVD converged after %d passes", n_passes)
                return ritz
            if n_passes >= max_passes:
                raise NotConvergedError(
                    f"No convergence in {n_passes} passes; raise max_passes or tolerance"
                )

    def vectors(self, k: int) -> DataFrame:
        """Return the first ``k`` columns of the basis X as book vectors, and of AX as user vectors.

        Book rows are rotated within their partitions, so the shards only need to emit user rows.
        """
        rotation = self.rotation[:, :k]
        user_vectors = self.shards.means(
            self._step(_emit_user_vectors, self.sums, rotation)
        )
        return user_vectors.union(
            self.sums.mapInArrow(partial(_rotate_rows, rotation=rotation), ROW_DDL)
        )

    def _improve(self, roots: Iterable[float], scale: float, dtype: type) -> Ritz:
        for root in roots:
            product = self._step(
                partial(_multiply, root=root, scale=scale, dtype=dtype),
                self.sums,
                self.rotation,
            )
            self.scratch.release(self.sums)
            self.sums, self.rotation = product, None
        moments = self.shards.total(
            self._step(_compute_moments, self.sums, None), "moments"
        )
        ritz = Ritz.from_moments(moments, self.width)
        self.rotation = ritz.rotation
        return ritz

    def _step(
        self,
        shard_fn: ShardFunction,
        basis: DataFrame | None,
        rotation: np.ndarray | None,
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard's rows of the basis X and of AX, and write the summed results.

        If a user is split across shards, their row of AX is a sum over those shards, which needs an extra shuffle.
        """
        project = partial(_project, rotation=rotation, width=self.width, seed=self.seed)
        if not self.shards.has_divided_users:
            return self.shards.advance(
                lambda shard, received: shard_fn(shard, project(shard, received)), basis
            )
        projected = self.shards.advance(
            lambda shard, received: _to_weighted_terms(shard, project(shard, received)),
            basis,
        )
        result = self.shards.advance(
            lambda shard, received: shard_fn(shard, _restore_rows_from_sums(received)),
            projected,
        )
        self.scratch.release(projected)
        return result


def _project(
    shard: Shard,
    received: dict[str, Vectors],
    rotation: np.ndarray | None,
    width: int,
    seed: int,
) -> dict[str, Vectors]:
    """Return the shard's rows of X and its partial sums of AX."""
    books = received.get("book") or shard.books.send(
        seeded_normal_vectors(shard.books.ids, width, seed)
    )
    if rotation is not None:
        books = books._replace(values=books.values @ rotation)
    users = sparse_dense_matmul(
        shard.users.positions, shard.books.positions, shard.values, books.values
    )
    return {"user": shard.users.send(users), "book": books}


def _to_weighted_terms(shard: Shard, rows: dict[str, Vectors]) -> dict[str, Vectors]:
    """Weight the book rows so that ``_restore_rows_from_sums`` recovers them unchanged after a shuffle."""
    return rows | {"book": shard.books.send_for_mean(rows["book"].values)}


def _restore_rows_from_sums(sums: dict[str, Vectors]) -> dict[str, Vectors]:
    return sums | {"book": sums["book"]._replace(values=sums["book"].means())}


def _multiply(
    shard: Shard, rows: dict[str, Vectors], root: float, scale: float, dtype: type
) -> dict[str, Vectors]:
    """Compute this shard's partial sums of (A'A - root) X / scale."""
    product = sparse_dense_matmul(
        shard.books.positions, shard.users.positions, shard.values, rows["user"].values
    )
    product -= root * shard.books.shares(rows["book"]) * rows["book"].values
    return {"book": shard.books.send(np.divide(product, scale, dtype=dtype))}


def _compute_moments(shard: Shard, rows: dict[str, Vectors]) -> dict[str, Vectors]:
    """Compute this shard's contribution to X'X, (AX)'(AX) and the column sums of AX."""
    users = rows["user"].values
    books = rows["book"].values
    weighted_users = shard.users.shares(rows["user"]) * users
    weighted_books = shard.books.shares(rows["book"]) * books
    return {
        "moments": Vectors.single(
            np.vstack(
                [
                    books.T @ weighted_books,
                    users.T @ weighted_users,
                    weighted_users.sum(axis=0),
                ]
            )
        )
    }


def _emit_user_vectors(shard: Shard, rows: dict[str, Vectors]) -> dict[str, Vectors]:
    return {"user": shard.users.send_for_mean(rows["user"].values)}


def _rotate_rows(
    sums: Iterator[pa.RecordBatch], rotation: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for kind, vectors in iter_messages(sums):
        yield to_vector_rows(kind, vectors.ids, vectors.values @ rotation)
