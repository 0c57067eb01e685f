"""Change data capture for rating streams, using keyed streaming state instead of stored table lookups."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfrank import limits
from shelfrank.functions.arrays import batch_slices
from shelfrank.operators.cleaning import PAIR_KEYS, filter_valid_ratings
from shelfrank.operators.partitioning import bucket, get_shuffle_partitions
from shelfrank.sources.store import Store

# Binary layout of a rating version in the state. Dates are epoch microseconds, with the minimum int64 for null.
VERSION_DTYPE = np.dtype(
    [
        ("user_id", "<i8"),
        ("book_id", "<i8"),
        ("rating", "<f8"),
        ("seq", "<i8"),
        ("date_added", "<i8"),
    ]
)
_NULL_DATE_SENTINEL = -(2**63)

# Maximum changed versions per output row. A Python worker buffers the output and new state of every slot until it
# has a full Arrow batch of rows, so row size must be bounded to bound its memory use.
VERSIONS_PER_ROW = 16

_CHANGES_SCHEMA = "user_id long, book_id long, rating double, seq long, date_added long, old_rating double, old_date long"
_SLOTS_FILE = "_state_slots.json"


def deduplicate_by_seq(ratings: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``seq``, emitting the first occurrence. The state holds one entry per ``seq``."""
    return ratings.dropDuplicates(["seq"])


def capture_rating_changes(ratings: DataFrame, store: Store) -> DataFrame:
    """Return each batch's inserted and updated ratings, with the ``old_rating`` and ``old_date`` they replace.

    The state holds only the latest version of each (user, book) pair, so replayed and superseded rows are ignored.
    Pairs are hashed into *slots*, which serve as state keys and spread a hot user or book across all tasks.
    Hot pairs are reduced by map-side deduplication before the shuffle.

    A batch rewrites only the slots it changes. The slot count (see ``limits.STATE_SLOTS``) is saved in ``store`` when
    the stream first starts and is fixed from then on.
    """
    versions = filter_valid_ratings(ratings).select(
        *(col(name).cast("long") for name in (*PAIR_KEYS, "seq")),
        col("rating").cast("double"),
        coalesce(unix_micros("date_added"), lit(_NULL_DATE_SENTINEL)).alias(
            "date_added"
        ),
    )
    changes = (
        versions.withColumn(
            "slot", bucket(struct(*PAIR_KEYS), _get_slot_count(ratings, store))
        )
        .mapInArrow(_pack_latest_versions, "slot long, version binary")
        .groupBy("slot")
        .applyInPandasWithState(
            _update_slot_state,
            "new binary, old binary",
            "versions binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .mapInArrow(_unpack_changes, _CHANGES_SCHEMA)
    )
    date_columns = {
        name: timestamp_micros(nullif(name, lit(_NULL_DATE_SENTINEL)))
        for name in ("date_added", "old_date")
    }
    return changes.withColumns(date_columns)


def _get_slot_count(ratings: DataFrame, store: Store) -> int:
    if not (store.folder / _SLOTS_FILE).exists():
        store.folder.write_json(
            _SLOTS_FILE,
            {
                "n_slots": limits.STATE_SLOTS.of(ratings)
                * get_shuffle_partitions(ratings)
            },
        )
    return store.folder.read_json(_SLOTS_FILE)["n_slots"]


def _pack_latest_versions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        versions = np.empty(len(batch), VERSION_DTYPE)
        for name in VERSION_DTYPE.names:
            versions[name] = batch[name].to_numpy()
        latest_indices = _latest_version_indices(versions)
        buffer = pa.py_buffer(versions[latest_indices].tobytes())
        packed = pa.Array.from_buffers(
            pa.binary(VERSION_DTYPE.itemsize), len(latest_indices), [None, buffer]
        )
        yield pa.record_batch(
            {
                "slot": batch["slot"].take(latest_indices),
                "version": packed.cast(pa.binary()),
            }
        )


def _update_slot_state(
    _: tuple, arriving: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge incoming versions into a slot's state and emit the changes.

    The output is serialized to bytes because Spark pads these frames with nulls, which could coerce IDs to doubles.
    """
    current = previous = np.frombuffer(
        state.get[0] if state.exists else b"", VERSION_DTYPE
    )
    for pdf in arriving:
        versions = np.frombuffer(
            b"".join([current.tobytes(), *pdf["version"]]), VERSION_DTYPE
        )
        current = versions[_latest_version_indices(versions)]

    old = np.zeros(len(current), VERSION_DTYPE)
    old["rating"], old["date_added"] = np.nan, _NULL_DATE_SENTINEL
    if len(previous):
        old[np.searchsorted(current[PAIR_KEYS], previous[PAIR_KEYS])] = previous
    is_changed = np.isnan(old["rating"]) | (current["seq"] > old["seq"])
    if is_changed.any():
        state.update((current.tobytes(),))
        yield pd.DataFrame(
            {
                "new": _serialize_versions(current[is_changed]),
                "old": _serialize_versions(old[is_changed]),
            }
        )


def _serialize_versions(versions: np.ndarray) -> list[bytes]:
    payload = versions.tobytes()
    return [
        payload[chunk]
        for chunk in batch_slices(
            len(payload), VERSIONS_PER_ROW * VERSION_DTYPE.itemsize
        )
    ]


def _unpack_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        new, old = (
            np.frombuffer(b"".join(column.to_pylist()), VERSION_DTYPE)
            for column in batch.columns
        )
        old_columns = {
            "old_rating": pa.array(old["rating"], from_pandas=True),
            "old_date": old["date_added"],
        }
        yield pa.record_batch(
            {name: new[name] for name in VERSION_DTYPE.names} | old_columns
        )


def _latest_version_indices(versions: np.ndarray) -> np.ndarray:
    """Return the index of the version with the highest ``seq`` for each (user, book) pair, sorted by pair."""
    order = np.lexsort((versions["seq"], versions["book_id"], versions["user_id"]))
    user_ids = versions["user_id"][order]
    book_ids = versions["book_id"][order]
    is_last = np.ones(len(order), bool)
    is_last[:-1] = (user_ids[:-1] != user_ids[1:]) | (book_ids[:-1] != book_ids[1:])
    return order[is_last]
