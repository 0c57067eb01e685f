"""Co-partition queries and items by index cell, so that only candidate matches are compared.

Both tables have an ``id`` and ``cells``, the IDs of the cells that a query probes or that an item is indexed in.
Rows are counted per cell, and cells are mapped to tiles of bounded size. Adjacent cells share tiles, so a query that
probes several of them is shuffled once, while a hot cell is split into a grid of tiles. A row is shuffled once to each
tile that needs it, and cells that are empty on the other side are skipped. Callers must keep cell IDs below
``MAX_CELLS``, which bounds the size of the layout broadcast to every executor.

When the index prunes little, the number of replicated rows grows with queries times items. Queries are then processed
in sequential waves, so that only one wave's shuffle data is on disk at a time.
"""

import logging
from bisect import bisect
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count_if,
    lit,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfrank.functions.arrays import (
    to_list_array,
    flatten_list_array,
    lengths,
    ranges,
    weighted_batch_slices,
)
from shelfrank.operators.partitioning import (
    by_tile,
    materialize_in_waves,
    join_lookup,
    n_pieces,
    parallelism,
    assign_wave,
)

logger = logging.getLogger(__name__)

MAX_CELLS = 2**20

# Row replicas that a task assigns to tiles per batch.
REPLICAS_PER_BATCH = 50_000

# Row replicas per wave. Every wave reshuffles the items, so the budget always allows a few replicas per indexed item.
WAVE_COPIES, COPIES_PER_ITEM = 2_000_000, 4


class RoutedRows(NamedTuple):
    """Rows with a ``cells`` column, or with a ``route`` function that computes it in the consuming task.

    This fuses routing and replication into one Python worker instead of chaining two. The optional ``trim`` prunes
    each replica to what its tile's cells need. ``encode`` compacts replicas for the shuffle, and ``decode`` restores
    them in the tile.
    """

    rows: DataFrame
    route: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None
    trim: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None
    encode: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None
    decode: Callable[[pa.Table], pa.Table] | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, with ``cells`` as the last column."""
        return f"{self.rows.drop('cells').schema.toDDL()}, cells array<int>"

    @property
    def table(self) -> DataFrame:
        """The rows with their ``cells`` column."""
        return (
            self.rows
            if self.route is None
            else self.rows.mapInArrow(self.route, self.ddl)
        )


class CellAssignments:
    """Queries and items with their assigned ``cells``. Both inputs are scanned more than once."""

    def __init__(self, queries: DataFrame | RoutedRows, items: DataFrame | RoutedRows):
        self.queries, self.items = (
            side if isinstance(side, RoutedRows) else RoutedRows(side)
            for side in (queries, items)
        )

    def search(
        self,
        search_tile: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
        block_size: int,
        excluded: DataFrame | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Apply ``search_tile`` to each tile's queries and items, up to roughly ``block_size`` of each.

        The (``id``, ``match_id``) pairs in ``excluded`` are passed in with the queries, as rows without a vector.
        ``merge`` aggregates all results for a subset of queries. If it is given, a large search runs in waves.
        """
        layout = self._lay_out(block_size)
        n_waves = (
            1
            if merge is None
            else layout.n_waves(block_size, parallelism(self.items.rows))
        )
        if n_waves == 1:
            matches = self._search_tiles(layout, search_tile, schema, excluded)
            return matches if merge is None else merge(matches)

        def search_wave(wave_id: int) -> DataFrame:
            in_wave = assign_wave("id", n_waves) == wave_id
            wave = CellAssignments(
                self.queries._replace(rows=self.queries.rows.filter(in_wave)),
                self.items,
            )
            wave_excluded = None if excluded is None else excluded.filter(in_wave)
            return merge(
                wave._search_tiles(
                    wave._lay_out(block_size), search_tile, schema, wave_excluded
                )
            )

        return materialize_in_waves(n_waves, search_wave)

    def _lay_out(self, block_size: int) -> "CellLayout":
        n_queries, n_items, n_run_starts, n_first_probes = self._count()
        return CellLayout.of(
            n_queries,
            n_items,
            block_size,
            parallelism(self.items.rows),
            n_run_starts,
            n_first_probes.sum(),
        )

    def _search_tiles(
        self,
        layout: "CellLayout",
        search_tile: Callable,
        schema: StructType | str,
        excluded: DataFrame | None,
    ) -> DataFrame:
        broadcast_layout = self.items.rows.sparkSession.sparkContext.broadcast(
            tuple(layout)
        )
        queries = _replicate_to_tiles(self.queries, broadcast_layout, query_id="id")
        if excluded is not None:
            exclusions = _replicate_to_tiles(
                RoutedRows(self._meeting(excluded)),
                broadcast_layout,
                query_id="id",
                item_id="match_id",
            )
            queries = append_exclusion_rows(queries, exclusions)
        items = _replicate_to_tiles(self.items, broadcast_layout, item_id="id")
        tiles = by_tile(queries, layout.n_tiles).cogroup(by_tile(items, layout.n_tiles))
        decoders = self.queries.decode, self.items.decode

        def decode_and_search(left: pa.Table, right: pa.Table) -> pa.Table:
            return search_tile(
                *(
                    decode(rows) if decode else rows
                    for decode, rows in zip(decoders, (left, right))
                )
            )

        return tiles.applyInArrow(decode_and_search, schema)

    def _meeting(self, pairs: DataFrame) -> DataFrame:
        """Return the query-item pairs that share at least one cell, with their shared ``cells``."""
        with_item_cells = join_lookup(
            pairs, self.items.table.selectExpr("id as match_id", "cells"), "match_id"
        )
        joined = join_lookup(
            with_item_cells,
            self.queries.table.selectExpr("id", "cells as visited"),
            "id",
        )
        return joined.selectExpr(
            "id", "match_id", "array_intersect(visited, cells) as cells"
        ).filter("size(cells) > 0")

    def _count(self) -> list[np.ndarray]:
        """Count per cell: queries, items, queries that start a run of consecutive cells, and first probes."""
        probes = self.queries.table.select(
            "cells", posexplode("cells").alias("place", "cell")
        ).selectExpr(
            "cell",
            "true",
            "false",
            "not get(cells, place - 1) <=> cell - 1",
            "place = 0",
        )
        item_cells = self.items.table.selectExpr(
            "explode(cells)", "false", "true", "false", "false"
        )
        flags = probes.union(item_cells).toDF(
            "cell", "query", "item", "enters", "starts"
        )
        counts = flags.groupBy("cell").agg(*map(count_if, flags.columns[1:])).toArrow()
        cell, *columns = (column.to_numpy() for column in counts.columns)
        return [np.bincount(cell, column) for column in columns]


class _CellRange(NamedTuple):
    """Consecutive cells that share a grid of tiles, with an upper bound on the rows shuffled to it."""

    start: int
    stop: int
    query_blocks: int
    item_blocks: int
    n_sent: float


class CellLayout(NamedTuple):
    """Each cell's ``first_tile`` and grid dimensions in blocks, which are zero if it lacks either queries or items.

    ``n_sent`` is an upper bound on the rows shuffled, and ``n_filed`` is the total item count of the probed cells.
    """

    first_tile: np.ndarray
    query_blocks: np.ndarray
    item_blocks: np.ndarray
    n_tiles: int
    n_sent: float
    n_filed: float

    @classmethod
    def of(
        cls,
        n_queries: np.ndarray,
        n_items: np.ndarray,
        block_size: int,
        n_cores: int,
        n_run_starts: np.ndarray | None = None,
        n_distinct: float = np.inf,
    ) -> "CellLayout":
        """Pack consecutive cells into tiles. A small search uses smaller tiles, so that every core gets one.

        Of the ``n_distinct`` queries, ``n_run_starts`` probe a cell but not the previous one, which bounds the distinct
        queries in a cell range. An item block gets a single grid if that shuffles fewer rows than splitting its cells.
        """
        active_cells = np.flatnonzero(n_queries * n_items)
        cum_probes, cum_items = (
            np.append(0, np.cumsum(counts[active_cells]))
            for counts in (n_queries, n_items)
        )
        cum_run_starts = np.cumsum(n_queries if n_run_starts is None else n_run_starts)[
            active_cells
        ]
        probes_per_core = n_pieces(1.1 * cum_probes[-1], n_cores)

        def build_range(start: int, stop: int) -> _CellRange:
            n_probes = cum_probes[stop] - cum_probes[start]
            n_indexed = cum_items[stop] - cum_items[start]
            max_queries = min(
                n_probes,
                n_distinct,
                n_queries[active_cells[start]]
                + cum_run_starts[stop - 1]
                - cum_run_starts[start],
            )
            n_rows = max(
                n_pieces(max_queries, block_size), n_pieces(n_probes, probes_per_core)
            )
            n_columns = n_pieces(n_indexed, block_size)
            return _CellRange(
                start,
                stop,
                n_rows,
                n_columns,
                max_queries * n_columns + n_indexed * n_rows,
            )

        def split_range(
            start: int, stop: int, overflows: Callable[[_CellRange], bool]
        ) -> Iterator[_CellRange]:
            while start < stop:
                length = max(
                    1,
                    bisect(
                        range(start + 1, stop + 1),
                        False,
                        key=lambda end: overflows(build_range(start, end)),
                    ),
                )
                yield build_range(start, start + length)
                start += length

        first_tile, query_blocks, item_blocks = np.zeros((3, len(n_queries)), np.int64)
        n_tiles = n_sent = 0
        for block in split_range(0, len(active_cells), lambda r: r.item_blocks > 1):
            subranges = list(
                split_range(block.start, block.stop, lambda r: r.query_blocks > 1)
            )
            for grid in (
                [block]
                if block.n_sent < sum(r.n_sent for r in subranges)
                else subranges
            ):
                cells = active_cells[grid.start : grid.stop]
                first_tile[cells], query_blocks[cells], item_blocks[cells] = (
                    n_tiles,
                    grid.query_blocks,
                    grid.item_blocks,
                )
                n_tiles = n_tiles + grid.query_blocks * grid.item_blocks
                n_sent = n_sent + grid.n_sent
        logger.debug("Scoring %d pairs", n_queries @ n_items)
        logger.debug("Sending up to %d rows to %d tiles", n_sent, n_tiles)
        return cls(
            first_tile,
            query_blocks,
            item_blocks,
            max(n_tiles, 1),
            n_sent,
            cum_items[-1],
        )

    def n_waves(self, block_size: int, n_cores: int) -> int:
        """Return the wave count that keeps shuffle data proportional to the items, with full tiles for every core."""
        return n_pieces(
            self.n_sent,
            max(WAVE_COPIES, COPIES_PER_ITEM * self.n_filed, 2 * block_size * n_cores),
        )


def assign_cells(
    rows: DataFrame,
    select_cells: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]],
    step: int,
) -> RoutedRows:
    """Add ``cells`` in chunks of ``step`` rows. ``select_cells`` returns ascending row indices and their cell IDs."""

    def append_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[start : start + step]
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            row_idx, cells = select_cells(chunk)
            yield chunk.append_column(
                "cells",
                to_list_array(
                    cells.astype(np.int32), np.bincount(row_idx, minlength=len(chunk))
                ),
            )

    return RoutedRows(rows, append_cells)


def append_exclusion_rows(queries: DataFrame, excluded: DataFrame) -> DataFrame:
    """Append excluded pairs as query rows. Their arrays are empty because Arrow is slow to write null arrays."""
    array_types = {
        name: dtype
        for name, dtype in queries.drop(*excluded.columns).dtypes
        if dtype.startswith("array")
    }
    empty_arrays = {name: array().cast(dtype) for name, dtype in array_types.items()}
    return queries.unionByName(
        excluded.withColumns(empty_arrays), allowMissingColumns=True
    )


def cogroup_by_cell(
    queries: pa.Table, items: pa.Table
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield the queries and items of each cell in a tile that has both."""
    queries, items = queries.combine_chunks(), items.combine_chunks()
    query_groups = _group_rows_by_cell(queries)
    item_groups = _group_rows_by_cell(items)
    queries, items = (side.drop_columns(["cells", "tile"]) for side in (queries, items))
    for cell in sorted(query_groups.keys() & item_groups.keys()):
        yield queries.take(query_groups[cell]), items.take(item_groups[cell])


def _replicate_to_tiles(
    side: RoutedRows,
    layout: Broadcast,
    query_id: str | None = None,
    item_id: str | None = None,
) -> DataFrame:
    """Replicate each row per ``tile``: to one hashed block on an axis with an ID column, otherwise to all blocks."""

    def hash_id(name: str | None) -> Column:
        return (
            lit(-1).cast("bigint")
            if name is None
            else shiftrightunsigned(xxhash64(name), 1)
        )

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replicas = _replicate_batches(layout, route(batches) if route else batches)
        replicas = map(trim, replicas) if trim else replicas
        return map(encode, replicas) if encode else replicas

    rows, route, trim, encode, _ = side
    hashed = rows.withColumns(
        {"query_draw": hash_id(query_id), "item_draw": hash_id(item_id)}
    )
    return hashed.mapInArrow(assign_tiles, f"{side.ddl}, tile bigint")


def _replicate_batches(
    broadcast_layout: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    layout = CellLayout(*broadcast_layout.value)
    for batch in batches:
        sizes = lengths(batch["cells"])
        cells = flatten_list_array(batch["cells"])
        row_idx = np.repeat(np.arange(len(batch)), sizes)
        offsets = np.append(0, np.cumsum(sizes))
        # Within a cell's grid, an input row maps to one grid row, one grid column or a single tile.
        first = layout.first_tile[cells]
        stride = np.ones(len(cells), np.int64)
        count = layout.item_blocks[cells] > 0
        axes = ("query_draw", layout.query_blocks, layout.item_blocks[cells]), (
            "item_draw",
            layout.item_blocks,
            1,
        )
        for name, n_blocks, step in axes:
            hashes = batch[name].to_numpy()[row_idx]
            n_blocks = n_blocks[cells]
            first = first + np.where(
                hashes < 0, 0, hashes % np.maximum(n_blocks, 1) * step
            )
            stride = np.where(hashes < 0, step, stride)
            count = np.where(hashes < 0, n_blocks, count)

        payload = batch.drop_columns(["cells", "query_draw", "item_draw"])
        for chunk in weighted_batch_slices(
            np.bincount(row_idx, count, len(batch)), REPLICAS_PER_BATCH
        ):
            chunk_entries = np.arange(offsets[chunk.start], offsets[chunk.stop])
            entry_idx = np.repeat(chunk_entries, count[chunk_entries])
            tile = (
                first[entry_idx]
                + ranges(0 * chunk_entries, count[chunk_entries]) * stride[entry_idx]
            )
            order = np.lexsort((tile, row_idx[entry_idx]))
            entry_idx, tile = entry_idx[order], tile[order]
            group_starts = np.flatnonzero(
                (np.diff(row_idx[entry_idx], prepend=-1) != 0)
                | (np.diff(tile, prepend=-1) != 0)
            )
            cells_in_tile = to_list_array(
                cells[entry_idx], np.diff(group_starts, append=len(entry_idx))
            )
            yield payload.take(row_idx[entry_idx[group_starts]]).append_column(
                "cells", cells_in_tile
            ).append_column("tile", tile[group_starts])


def _group_rows_by_cell(rows: pa.Table) -> dict[int, np.ndarray]:
    cells = flatten_list_array(rows["cells"])
    order = np.argsort(cells, kind="stable")
    distinct_cells, group_starts = np.unique(cells[order], return_index=True)
    row_idx = np.repeat(np.arange(len(rows)), lengths(rows["cells"]))[order]
    return dict(zip(distinct_cells.tolist(), np.split(row_idx, group_starts[1:])))
