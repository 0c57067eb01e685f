"""A size-bounded Bloom filter that drops non-matching rows before a join's shuffle.

The low bits of a 64-bit hash select a cell, and three groups of its high bits each select one bit in that cell. An
undersized filter only produces more false positives, which the join then removes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, expr, lit, pmod

# Allocate a few 8-byte cells per hash, up to a maximum filter size of 32 MB.
CELLS_PER_HASH, MAX_CELLS = 2, 2**22

_HASH_SHIFTS = (40, 46, 52)


class Sieve(NamedTuple):
    """A Bloom filter over a set of hashes, broadcast to every executor."""

    cells: Broadcast

    @classmethod
    def of(
        cls, df: DataFrame, hash_column: Column | str, max_cells: int = MAX_CELLS
    ) -> "Sieve":
        """Build a filter from well-mixed 64-bit hashes. Scans ``df`` twice; ``max_cells`` must be a power of two."""
        n_cells = min(1 << (CELLS_PER_HASH * df.count()).bit_length(), max_cells)
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
                for shift in _HASH_SHIFTS
            )
        )
        nonzero_cells = (
            df.select(hash_column)
            .toDF("hash")
            .groupBy(pmod("hash", lit(n_cells)))
            .agg(bit_or(bitmask))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(cells))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test hashes for membership on an executor. May return false positives, but never false negatives."""
        cells = self.cells.value
        bitmask = np.bitwise_or.reduce(
            [1 << (hashes >> shift & 63) for shift in _HASH_SHIFTS]
        )
        return cells[hashes & len(cells) - 1] & bitmask == bitmask

    def passes(self, hash_column: Column) -> Column:
        """Return ``may_hold`` as a filter predicate. Only the hash column is sent to the Python worker."""

        def might_contain(hashes: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(hashes.to_numpy()))

        return arrow_udf(might_contain, "boolean")(hash_column)
