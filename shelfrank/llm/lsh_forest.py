"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree reads the MinHash signatures from its own offset and is stored as a sorted list of entries. Sets that agree on
a tree's first ``min_depth`` values form a *region* (an LSH bucket). A set's candidates are its neighbours under the
shortest prefix shared by at most ``leaf_size`` sets: the whole region if it is sparse, or a deeper node if it is dense
(``crowded``). This caps each set at ``leaf_size`` candidates per tree, however many similar sets exist.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline, xxhash64

from shelfrank.functions.arrays import ranges, matrix_to_list_array
from shelfrank.llm.rows import Columns, rebatch
from shelfrank.llm.words import mix64
from shelfrank.operators.partitioning import MAX_TASKS, n_pieces, parallelism

LABEL_COLUMNS_DDL = "regions array<bigint>, paths array<bigint>"

# Number of 8-bit levels in a set's path below its region.
PATH_LEVELS = 7

# Number of sorted entries a task holds in memory at once.
BATCH_ENTRIES = 1_000_000

_NEIGHBOURS_DDL = (
    "node bigint, other bigint, region bigint, region_size bigint, crowded boolean"
)


class LSHForest(NamedTuple):
    """LSH forest parameters. Only ``n_trees`` and ``min_depth`` determine which sets share a region."""

    n_trees: int = 24
    min_depth: int = 4
    leaf_size: int = 6

    @property
    def n_hashes(self) -> int:
        """Signature length. Each tree derives its regions from different hashes, so trees miss a pair independently."""
        return self.n_trees * self.min_depth

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no region."""
        return (1 - similarity**self.min_depth) ** self.n_trees

    def labels(self, signatures: np.ndarray) -> Columns:
        """Compute the ``LABEL_COLUMNS_DDL`` columns for a batch of signatures, one element per tree. Runs on executors."""
        tree_offsets = self.min_depth * np.arange(self.n_trees)
        regions = np.tile(
            mix64(tree_offsets.astype(np.uint64) + 1), (len(signatures), 1)
        )
        paths = np.zeros_like(regions)
        for depth in range(self.min_depth + PATH_LEVELS):
            values = signatures[:, (tree_offsets + depth) % self.n_hashes].astype(
                np.uint64
            )
            if depth < self.min_depth:
                regions = mix64(regions ^ values)
            else:
                paths = paths << 8 | mix64(values) & 255
        return {
            "regions": matrix_to_list_array(regions.view(np.int64)),
            "paths": matrix_to_list_array(paths.view(np.int64)),
        }


def neighbours(labelled_df: DataFrame, forest: LSHForest) -> DataFrame:
    """Pair each ``node`` with its preceding neighbours (``other``) in every tree.

    The input needs ``node`` and the ``LABEL_COLUMNS_DDL`` columns. Output rows also include the ``region``, its
    ``region_size`` and whether it is dense (``crowded``). All pairs in a sparse region are neighbours. Every set in a
    dense region gets a row, paired with itself if it has no predecessor. Entries are range-partitioned, so a region
    does not have to fit in one task; any region that may have been split is treated as dense.
    """
    entries = labelled_df.select("node", inline(arrays_zip("regions", "paths"))).toDF(
        "node", "region", "path"
    )
    n_tasks = min(
        MAX_TASKS,
        max(
            parallelism(entries),
            n_pieces(labelled_df.count() * forest.n_trees, BATCH_ENTRIES),
        ),
    )
    sort_keys = ["region", "path", xxhash64("region", "node")]
    sorted_entries = entries.repartitionByRange(
        n_tasks, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_entries.mapInArrow(
        partial(_find_neighbours, forest.leaf_size), _NEIGHBOURS_DDL
    )


def find_leaf_starts(
    regions: np.ndarray, paths: np.ndarray, leaf_size: int
) -> np.ndarray:
    """Return the start index of each sorted entry's leaf: its highest ancestor with at most ``leaf_size`` entries.

    An entry whose full path is shared by more than ``leaf_size`` entries forms its own leaf.
    """
    leaf_starts = np.arange(len(regions))
    for n_levels in reversed(range(PATH_LEVELS + 1)):
        run_starts, run_sizes = _find_prefix_runs(
            regions, paths >> 8 * (PATH_LEVELS - n_levels)
        )
        leaf_starts = np.where(run_sizes <= leaf_size, run_starts, leaf_starts)
    return leaf_starts


def _find_neighbours(
    leaf_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, BATCH_ENTRIES):
        regions = batch["region"].to_numpy()
        may_be_split = (regions == regions[0]) | (regions == regions[-1])
        may_have_neighbours = may_be_split | (
            _find_prefix_runs(regions, regions)[1] > 1
        )
        nodes, regions, paths = (
            column.to_numpy()[may_have_neighbours] for column in batch.columns
        )
        region_start, region_size = _find_prefix_runs(regions, regions)
        is_dense = may_be_split[may_have_neighbours] | (region_size > leaf_size)

        # Pair the first entry of a leaf with its predecessor, the earlier entry with the longest common prefix.
        positions = np.arange(len(nodes))
        starts = np.maximum(
            np.minimum(find_leaf_starts(regions, paths, leaf_size), positions - 1),
            region_start,
        )
        counts = np.maximum(positions - starts, is_dense)
        src_idx = np.repeat(positions, counts)
        columns = [
            nodes[src_idx],
            nodes[ranges(starts, counts)],
            regions[src_idx],
            region_size[src_idx],
            is_dense[src_idx],
        ]
        yield pa.record_batch(
            columns, names=["node", "other", "region", "region_size", "crowded"]
        )


def _find_prefix_runs(
    regions: np.ndarray, prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each entry, the start index and length of the run with the same region and prefix."""
    starts = np.flatnonzero(
        np.append(True, (regions[1:] != regions[:-1]) | (prefixes[1:] != prefixes[:-1]))
    )
    sizes = np.diff(starts, append=len(regions))
    return np.repeat(starts, sizes), np.repeat(sizes, sizes)
