"""Ratings in bounded-size shards, for training models that keep a vector per user or book.

Ratings are sharded by user; a user with too many ratings is split across several shards.
Each shard works on a local copy of the vectors it references. After each step the copies are summed by
id, and the sums are returned to the shards that sent them: a sparse all-reduce using two shuffles.
No vector table is broadcast or collected, and a book rated by every user costs one vector per shard.
The ratings are partitioned into shards once, and that partitioning is reused for all steps.

Local copies far outnumber the ids, so only the sums are kept between steps. With many shards, a step runs in
several waves. Each wave adds its copies to the running sums, so disk usage is those sums plus one wave's copies.
Users contained in a single shard are final after its wave and are removed from the running sums.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    exists,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from shelfrank import limits
from shelfrank.functions.arrays import (
    to_list_array,
    flatten_list_array,
    lengths,
    matrix_to_list_array,
    sparse_dense_matmul,
    starts,
)
from shelfrank.operators.activity import ENTITIES
from shelfrank.operators.partitioning import (
    bucket,
    by_tile,
    deal_tiles,
    find_hot_keys,
    n_pieces,
    with_salt_counts,
)
from shelfrank.sources.scratch import ScratchArea

# Vectors are shuffled as messages (``parcels``): one row per ``kind``, shard and ``owner``, the reducer
# for their ids. Sums are computed in double precision and returned in the ``dtype`` of their inputs.
MESSAGE_DDL = "kind string, shard int, owner int, dtype string, ids array<long>, counts array<long>, vectors binary"
HEADER_COLUMNS = ["kind", "shard", "owner", "dtype"]

# An owner's sums form one message, which also records the contributing shards and the ids each one sent.
SENDER_COLUMNS = ["senders", "n_sent", "sent_ids"]
SUM_DDL = f"{MESSAGE_DDL}, senders array<int>, n_sent array<int>, sent_ids array<long>, sent_dtype string"

ROW_DDL = "kind string, id long, vector array<double>"

# Shards per wave. Each wave rewrites the running sums, so past MAX_WAVES the wave size grows instead.
WAVE_SHARDS, MAX_WAVES = 12, 16

# Small inputs are still split into a few shards, about one per MIN_SHARD_RATINGS ratings.
SMALL_INPUT_SHARDS = 8
MIN_SHARD_RATINGS = 2_000

# Maximum multiple of the default rating count that a shard may hold if it has few enough distinct ids.
MAX_SHARD_GROWTH = 8

# Maximum number of per-shard totals that one task sums or the driver collects.
FAN_IN = 64

# Fibonacci hashing: multiplying by 2**64 over the golden ratio evenly distributes ids with a regular pattern.
GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Vectors(NamedTuple):
    """One vector per id, with the number of ratings that contributed to it."""

    ids: np.ndarray
    counts: np.ndarray
    values: np.ndarray

    @classmethod
    def single(cls, values: np.ndarray) -> "Vectors":
        """Wrap a shard's contribution to a global total that is not keyed by user or book."""
        return cls(np.zeros(1, np.int64), np.ones(1, np.int64), values.reshape(1, -1))

    def take(self, positions: np.ndarray) -> "Vectors":
        """Return the entries at the given positions."""
        return Vectors(*(array[positions] for array in self))

    def means(self) -> np.ndarray:
        """Convert sums of ``ShardEntityIndex.send_for_mean`` to each id's mean, weighted by shard rating counts."""
        return self.values / self.counts[:, None]


class ShardEntityIndex(NamedTuple):
    """Index of a shard's users or books: distinct ids, each rating's position in them, and rating counts per id."""

    ids: np.ndarray
    positions: np.ndarray
    counts: np.ndarray

    def send(self, values: np.ndarray) -> Vectors:
        """Wrap ``values``, one row per id, as this shard's contribution to the sums."""
        return Vectors(self.ids, self.counts, values)

    def send_for_mean(self, values: np.ndarray) -> Vectors:
        """Weight ``values`` by rating count, as this shard's contribution to a weighted mean."""
        return self.send(values * self.counts[:, None].astype(values.dtype))

    def shares(self, received: Vectors) -> np.ndarray:
        """Return the fraction of each id's ratings held by this shard, as a column vector."""
        return (self.counts / received.counts)[:, None]


@dataclass(frozen=True)
class Shard:
    """A task-local shard. ``cells`` has one row per rating, in an order that is deterministic across retries.

    ``features`` maps each entity that has features to their concatenation in ascending id order.
    """

    number: int
    cells: pa.Table
    features: dict[str, np.ndarray]

    @classmethod
    def unpack(cls, row: pa.Table) -> "Shard":
        """Build a shard from its single row of array columns."""
        feature_cols = {f"{entity}_features": entity for entity in ENTITIES}
        features = {
            entity: flatten_list_array(row[name])
            for name, entity in feature_cols.items()
            if name in row.column_names
        }
        rating_cols = (
            name
            for name in row.column_names
            if name != "shard" and name not in feature_cols
        )
        cells = pa.table({name: pc.list_flatten(row[name]) for name in rating_cols})
        sorted_cells = cells.sort_by(
            [("user_id", "ascending"), ("book_id", "ascending")]
        )
        return cls(row["shard"][0].as_py(), sorted_cells, features)

    @cached_property
    def users(self) -> ShardEntityIndex:
        """The index of users with ratings in this shard."""
        return self._side("user_id")

    @cached_property
    def books(self) -> ShardEntityIndex:
        """The index of books with ratings in this shard."""
        return self._side("book_id")

    @cached_property
    def values(self) -> np.ndarray:
        """The ``value`` of each rating."""
        return self.cells["value"].to_numpy()

    def _side(self, column: str) -> ShardEntityIndex:
        return ShardEntityIndex(
            *np.unique(
                self.cells[column].to_numpy(), return_inverse=True, return_counts=True
            )
        )


ShardFunction = Callable[[Shard, dict[str, Vectors]], dict[str, Vectors]]


def get_default_shard_count(
    cells: DataFrame, n_cells: int, growth_factor: int = 1
) -> int:
    """Return the shard count that gives each shard at most ``growth_factor`` times ``SHARD_RATINGS`` ratings."""
    min_shards = min(SMALL_INPUT_SHARDS, n_pieces(n_cells, MIN_SHARD_RATINGS))
    return max(
        min_shards, n_pieces(n_cells, growth_factor * limits.SHARD_RATINGS.of(cells))
    )


def get_min_shard_count(cells: DataFrame, n_cells: int) -> int:
    """Return the shard count for training whose cost is dominated by shuffling vectors.

    A shard sends one vector per book regardless of its rating count, so larger shards send fewer in total.
    Shards are made as large as possible without having more distinct ids than a default shard has ratings.
    """
    n_shards = get_default_shard_count(cells, n_cells, MAX_SHARD_GROWTH)
    n_default = get_default_shard_count(cells, n_cells)
    n_ids = (approx_count_distinct("user_id") + approx_count_distinct("book_id")).alias(
        "n_ids"
    )
    while n_shards < n_default:
        max_ids = (
            cells.groupBy(bucket("user_id", n_shards))
            .agg(n_ids)
            .agg(F.max("n_ids"))
            .first()[0]
        )
        if max_ids <= limits.SHARD_RATINGS.of(cells):
            return n_shards
        n_shards *= 2
    return n_default


@dataclass(frozen=True)
class ShardedRatings:
    """Ratings packed as one row per shard, with arrays of ``user_id``, ``book_id``, ``value`` and any extra columns."""

    packed: DataFrame
    n_shards: int
    has_divided_users: bool
    scratch: ScratchArea

    @classmethod
    def build(
        cls,
        cells: DataFrame,
        n_cells: int,
        n_shards: int,
        scratch: ScratchArea,
        feature_fns: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    ) -> "ShardedRatings":
        """Shard the ratings based only on the data, so that training gives the same result on any cluster.

        ``feature_fns`` maps entities to transformations that add an ``<entity>_features`` array to rows with their id.
        A shard stores features once per id, not once per rating.
        """
        hot_users = (
            find_hot_keys(cells, ["user_id"], n_pieces(n_cells, 2 * n_shards))
            if n_shards > 1
            else None
        )
        shard = (
            bucket("user_id", n_shards) + bucket("book_id", col("pieces"))
        ) % n_shards
        sharded_df = with_salt_counts(cells, hot_users, "user_id").withColumn(
            "shard", shard
        )
        grouped_df = by_tile(sharded_df, n_shards, "shard").agg(
            collect_list(struct(*cells.columns)).alias("cells")
        )
        packed_df = grouped_df.select(
            "shard", *(f"cells.{name}" for name in cells.columns)
        )
        for entity, add_features in (feature_fns or {}).items():
            features = _collect_features_by_shard(
                sharded_df, entity, add_features, n_shards
            )
            packed_df = packed_df.join(features.hint("merge"), "shard")
        persisted_df = scratch.hold(
            deal_tiles(scratch.materialize(packed_df), n_shards, "shard")
        )
        return cls(persisted_df, n_shards, hot_users is not None, scratch)

    def step(
        self, shard_fn: ShardFunction, parcels: DataFrame | None = None
    ) -> DataFrame:
        """Run ``shard_fn`` on each shard with its incoming vectors from ``parcels``; return the results as messages."""
        n_owners = self.n_shards

        def process_shard(row: pa.Table, received: pa.Table | None) -> pa.Table:
            shard = Shard.unpack(row)
            results = shard_fn(
                shard, {} if received is None else _sum_messages(received.to_batches())
            )
            return pa.concat_tables(
                _partition_by_owner(kind, shard.number, vectors, n_owners)
                for kind, vectors in results.items()
            )

        shards = self.packed.groupBy("shard")
        if parcels is None:
            return shards.applyInArrow(
                lambda row: process_shard(row, None), MESSAGE_DDL
            )
        return shards.cogroup(by_tile(parcels, self.n_shards, "shard")).applyInArrow(
            process_shard, MESSAGE_DDL
        )

    def advance(
        self,
        shard_fn: ShardFunction,
        sums: DataFrame | None = None,
        rounded: bool = True,
    ) -> DataFrame:
        """Run a ``step`` that gives each shard the previous ``sums`` for the ids it sent, and materialize the new sums.

        If ``rounded``, sums are cast to the dtype of their inputs, which is how the next step receives them. Otherwise
        the last wave writes doubles.
        """
        n_waves = min(MAX_WAVES, n_pieces(self.n_shards, WAVE_SHARDS))
        running_sums = None
        final_sums = []
        is_entity = col("kind").isin(*ENTITIES)
        is_final = (col("kind") == "user") & lit(not self.has_divided_users)
        # All contributions to a global total share one id, so spread them over several owners to avoid skew.
        owner = when(is_entity, col("owner")).otherwise(
            col("shard") % n_pieces(self.n_shards, FAN_IN)
        )
        if sums is not None and "senders" not in sums.columns:
            sums = self._sums(_to_partial_sums(sums.filter(is_entity)), rounded)
        for wave in range(n_waves):
            shards = replace(
                self, packed=self.packed.filter(col("shard") % n_waves == wave)
            )
            messages = shards.step(
                shard_fn,
                (
                    None
                    if sums is None
                    else _build_replies(sums.filter(is_entity), wave, n_waves)
                ),
            )
            messages = _to_partial_sums(messages.withColumn("owner", owner))
            previous_sums = running_sums
            if previous_sums is not None:
                messages = messages.union(previous_sums.filter(~is_final))
                if not previous_sums.filter(is_final).isEmpty():
                    final_sums.append(
                        self.scratch.materialize(previous_sums.filter(is_final))
                    )
            running_sums = self.scratch.materialize(
                self._sums(messages, rounded or wave < n_waves - 1)
            )
            self.scratch.release(previous_sums)
        return reduce(DataFrame.union, final_sums, running_sums)

    def means(self, parcels: DataFrame) -> DataFrame:
        """Return the weighted means across all shards as rows of ``kind``, ``id`` and ``vector``.

        Sums from ``advance`` contain each id only once, so they are averaged without a shuffle.
        """
        if "senders" in parcels.columns:
            return parcels.drop(*SENDER_COLUMNS).mapInArrow(_sums_to_mean_rows, ROW_DDL)
        by_owner = by_tile(parcels, self.n_shards, "owner")
        return by_owner.applyInArrow(_aggregate_to_mean_rows, ROW_DDL)

    def total(self, parcels: DataFrame, kind: str) -> np.ndarray:
        """Sum the shards' ``Vectors.single`` contributions of one kind using tree aggregation."""
        messages = parcels.filter(col("kind") == kind)
        n_groups = self.n_shards
        while n_groups > FAN_IN:
            n_groups = n_pieces(n_groups, FAN_IN)
            rekeyed_df = messages.withColumn("shard", col("shard") % n_groups)
            messages = by_tile(rekeyed_df, n_groups, "shard").applyInArrow(
                _merge_messages, MESSAGE_DDL
            )
        return _sum_messages(messages.toArrow().to_batches())[kind].values[0]

    def _sums(self, parcels: DataFrame, rounded: bool) -> DataFrame:
        """Reduce partial sums by owner. The partial sums must have the dtype of their inputs."""

        def reduce_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _reduce_by_owner(batches, rounded)

        return by_tile(parcels, self.n_shards, "owner").applyInArrow(
            reduce_batches, SUM_DDL
        )


def iter_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Vectors]]:
    """Yield the kind and vectors of each message. Runs inside a task."""
    for row in (
        pa.table(batch[index : index + 1])
        for batch in batches
        for index in range(len(batch))
    ):
        yield row["kind"][0].as_py(), _deserialize_vectors(row)


def to_vector_rows(kind: str, ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Build a record batch with the ``ROW_DDL`` schema and one row per id."""
    return pa.record_batch(
        {
            "kind": pa.repeat(kind, len(ids)),
            "id": ids,
            "vector": matrix_to_list_array(values),
        }
    )


def _collect_features_by_shard(
    cells: DataFrame,
    entity: str,
    add_features: Callable[[DataFrame], DataFrame],
    n_shards: int,
) -> DataFrame:
    """Collect each shard's user or book features into one array, in ascending id order."""
    key = f"{entity}_id"
    feature_col = f"{entity}_features"
    features_df = deal_tiles(
        add_features(cells.select("shard", key).distinct()), n_shards, "shard"
    )
    deduplicated_df = features_df.groupBy("shard", key).agg(
        F.max(feature_col).alias(feature_col)
    )
    return deduplicated_df.groupBy("shard").agg(
        flatten(sort_array(collect_list(struct(key, feature_col)))[feature_col]).alias(
            feature_col
        )
    )


def _to_partial_sums(messages: DataFrame) -> DataFrame:
    """Convert each message to a partial sum with a single sender."""
    sender_exprs = F.array("shard"), F.array(size("ids")), col("ids")
    return messages.withColumns(
        dict(zip(SENDER_COLUMNS, sender_exprs), sent_dtype=col("dtype"))
    )


def _partition_by_owner(
    kind: str, shard: int, vectors: Vectors, n_owners: int
) -> pa.Table:
    """Hash-partition a shard's vectors by id into one message per destination owner."""
    owner_ids = (
        (vectors.ids.astype(np.uint64) * GOLDEN_MULTIPLIER) >> np.uint64(32)
    ) % np.uint64(n_owners)
    owners, sizes = np.unique(owner_ids.astype(np.int32), return_counts=True)
    kinds, dtypes = (
        pa.repeat(value, len(owners)) for value in (kind, vectors.values.dtype.name)
    )
    headers = pa.table(
        [kinds, np.full_like(owners, shard), owners, dtypes], HEADER_COLUMNS
    )
    return _pack(headers, sizes, vectors.take(np.argsort(owner_ids, kind="stable")))


def _pack(headers: pa.Table, sizes: np.ndarray, vectors: Vectors) -> pa.Table:
    """Serialize consecutive slices of the vectors into messages with the given headers."""
    values = np.ascontiguousarray(vectors.values, headers["dtype"][0].as_py())
    offsets = (np.append(starts(sizes), len(values)) * values[0].nbytes).astype(
        np.int32
    )
    payloads = pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )
    return (
        headers.select(HEADER_COLUMNS)
        .append_column("ids", to_list_array(vectors.ids, sizes))
        .append_column("counts", to_list_array(vectors.counts, sizes))
        .append_column("vectors", payloads)
    )


def _deserialize_vectors(parcels: pa.Table) -> Vectors:
    ids = flatten_list_array(parcels["ids"])
    raw_bytes = b"".join(payload.as_buffer() for payload in parcels["vectors"])
    values = np.frombuffer(raw_bytes, parcels["dtype"][0].as_py())
    return Vectors(
        ids, flatten_list_array(parcels["counts"]), values.reshape(len(ids), -1)
    )


def _split_by_kind(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Table]]:
    for batch in batches:
        kinds = batch["kind"].unique()
        for kind in kinds:
            yield kind.as_py(), pa.table(
                batch
                if len(kinds) == 1
                else batch.filter(pc.equal(batch["kind"], kind))
            )


def _sum_messages(batches: Iterable[pa.RecordBatch]) -> dict[str, Vectors]:
    """Sum vectors by kind and id, keeping only the running sums and one batch of messages in memory."""
    sums = {}
    for kind, messages in _split_by_kind(batches):
        sums[kind] = _add_vectors(sums.get(kind), _deserialize_vectors(messages))
    return sums


def _add_vectors(sums: Vectors | None, addends: Vectors) -> Vectors:
    ids, counts, values = (
        addends if sums is None else map(np.concatenate, zip(sums, addends))
    )
    unique_ids, positions = np.unique(ids, return_inverse=True)
    summed_values = sparse_dense_matmul(
        positions, np.arange(len(ids)), np.ones(len(ids)), values
    )
    return Vectors(
        unique_ids, np.bincount(positions, counts).astype(np.int64), summed_values
    )


def _reduce_by_owner(
    batches: Iterator[pa.RecordBatch], rounded: bool
) -> Iterator[pa.RecordBatch]:
    sums, dtypes, senders = {}, {}, {}
    for kind, messages in _split_by_kind(batches):
        sums[kind] = _add_vectors(sums.get(kind), _deserialize_vectors(messages))
        owner, dtypes[kind] = (
            messages["owner"].take([0]),
            messages["sent_dtype"][0].as_py(),
        )
        # Copy the arrays, because a view would keep the whole batch in memory.
        senders.setdefault(kind, []).append(
            [flatten_list_array(messages[name]).copy() for name in SENDER_COLUMNS]
        )
    for kind, vectors in sums.items():
        headers = pa.table(
            [[kind], owner, owner, [dtypes[kind] if rounded else "float64"]],
            HEADER_COLUMNS,
        )
        row = _pack(headers, np.array([len(vectors.ids)]), vectors)
        for name, arrays in zip(SENDER_COLUMNS, zip(*senders[kind])):
            row = row.append_column(
                name, matrix_to_list_array(np.concatenate(arrays)[None])
            )
        yield from row.append_column(
            "sent_dtype", pa.array([dtypes[kind]])
        ).to_batches()


def _build_replies(sums: DataFrame, wave: int, n_waves: int) -> DataFrame:
    """Build the reply messages for the shards in one wave."""
    wave_sums = sums.filter(exists("senders", lambda sender: sender % n_waves == wave))
    return wave_sums.mapInArrow(
        partial(_iter_reply_batches, wave=wave, n_waves=n_waves), MESSAGE_DDL
    )


def _iter_reply_batches(
    batches: Iterator[pa.RecordBatch], wave: int, n_waves: int
) -> Iterator[pa.RecordBatch]:
    """Yield a message for each sender in the wave, containing the sums for the ids it sent."""
    for row in (
        pa.table(batch[index : index + 1])
        for batch in batches
        for index in range(len(batch))
    ):
        senders, sizes, ids = (flatten_list_array(row[name]) for name in SENDER_COLUMNS)
        in_wave = senders % n_waves == wave
        if in_wave.any():
            sums = _deserialize_vectors(row)
            headers = row.select(["kind", "owner", "sent_dtype"]).take(
                0 * senders[in_wave]
            )
            headers = headers.add_column(
                1, "shard", pa.array(senders[in_wave])
            ).rename_columns(HEADER_COLUMNS)
            positions = np.searchsorted(sums.ids, ids[np.repeat(in_wave, sizes)])
            yield from _pack(headers, sizes[in_wave], sums.take(positions)).to_batches()


def _aggregate_to_mean_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for kind, vectors in _sum_messages(batches).items():
        yield to_vector_rows(kind, vectors.ids, vectors.means())


def _sums_to_mean_rows(sums: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for kind, vectors in iter_messages(sums):
        yield to_vector_rows(kind, vectors.ids, vectors.means())


def _merge_messages(parcels: pa.Table) -> pa.Table:
    shard = parcels["shard"][0].as_py()
    return pa.concat_tables(
        _partition_by_owner(kind, shard, sums, 1)
        for kind, sums in _sum_messages(parcels.to_batches()).items()
    )
