"""Distributed k-th key selection without sorting, using the weighted median of medians (Saukas and Song, 1998).

Each chunk of the table reports the median and count of its remaining keys. At least a quarter of all remaining keys
lie on either side of the weighted median of those medians, so each round discards at least a quarter, and usually
half. A single scan both counts the keys on each side of a pivot and computes the medians for the next pivot.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct

from shelfrank.llm.rows import rebatch
from shelfrank.sources.scratch import ScratchArea

# Number of keys a task holds in memory at once; each such chunk is summarised separately.
PART_KEYS = 2_000_000

# A table larger than one chunk is rematerialized once at most this fraction of its keys remains.
REWRITE_FRACTION = 1 / 8

Key = tuple[int, int]


class SelectionRound(NamedTuple):
    """A pivot and the number of candidate keys remaining when it was chosen."""

    pivot: Key
    n_remaining: int


def select_kth_key(keys: DataFrame, place: int) -> Key:
    """Return the key at 1-based rank ``place``, in ascending order of two non-null integer columns.

    Duplicate keys get consecutive ranks. Raises ``IndexError`` if ``place`` is out of range.
    """
    return run_selection_rounds(keys, place)[-1].pivot


def run_selection_rounds(keys: DataFrame, place: int) -> list[SelectionRound]:
    """Run the selection for ``select_kth_key`` and return every round. The last pivot is the selected key."""
    remaining_df = keys.toDF("major", "minor")
    key = struct("major", "minor")
    summaries = _summarise_partitions(remaining_df, None)
    rounds = []
    n_stored = summaries["size"].sum()
    if not 1 <= place <= n_stored:
        raise IndexError(f"There is no place {place} among {n_stored} keys")
    with ScratchArea(keys.sparkSession) as scratch:
        while True:
            pivot, n_remaining = _weighted_median(summaries), int(
                summaries["size"].sum()
            )
            rounds.append(SelectionRound(pivot, n_remaining))
            if n_stored > PART_KEYS and n_remaining <= REWRITE_FRACTION * n_stored:
                remaining_df, n_stored = scratch.materialize(remaining_df), n_remaining
            summaries = _summarise_partitions(remaining_df, pivot)
            below, above = (
                summaries[summaries["side"] < 0],
                summaries[summaries["side"] > 0],
            )
            n_up_to_pivot = n_remaining - above["size"].sum()
            if place <= below["size"].sum():
                remaining_df, summaries = (
                    remaining_df.filter(key < key_to_literal(pivot)),
                    below,
                )
            elif place > n_up_to_pivot:
                remaining_df, summaries, place = (
                    remaining_df.filter(key > key_to_literal(pivot)),
                    above,
                    place - n_up_to_pivot,
                )
            else:
                return rounds


def key_to_literal(key: Key) -> Column:
    """Convert a key to a struct literal that is comparable with a struct of two integer columns."""
    return struct(
        *(
            lit(value).cast("bigint").alias(name)
            for name, value in zip(("major", "minor"), key)
        )
    )


def _summarise_partitions(keys: DataFrame, pivot: Key | None) -> np.recarray:
    """Collect the ``size`` and median key for each chunk and ``side`` of the pivot, at most two rows per chunk."""
    schema = "side bigint, size bigint, major bigint, minor bigint"
    medians = keys.mapInArrow(partial(_partition_medians, pivot), schema).toArrow()
    return np.rec.fromarrays(
        [column.to_numpy() for column in medians.columns], names=medians.column_names
    )


def _partition_medians(
    pivot: Key | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch(batches, PART_KEYS):
        major, minor = (column.to_numpy() for column in chunk.columns)
        side_masks = {0: np.ones(len(chunk), bool)}
        if pivot is not None:
            is_major_equal = major == pivot[0]
            side_masks = {
                -1: (major < pivot[0]) | is_major_equal & (minor < pivot[1]),
                1: (major > pivot[0]) | is_major_equal & (minor > pivot[1]),
            }
        for side, mask in side_masks.items():
            if mask.any():
                summary = side, mask.sum(), *_median(major[mask], minor[mask])
                yield pa.record_batch(
                    [[int(value)] for value in summary],
                    names=["side", "size", "major", "minor"],
                )


def _median(major: np.ndarray, minor: np.ndarray) -> Key:
    """Return the lower median key in linear time."""
    median_index = (len(major) - 1) // 2
    median_major = np.partition(major, median_index)[median_index]
    median_index -= np.count_nonzero(major < median_major)
    return (
        median_major,
        np.partition(minor[major == median_major], median_index)[median_index],
    )


def _weighted_median(summaries: np.recarray) -> Key:
    summaries = summaries[np.lexsort((summaries["minor"], summaries["major"]))]
    median_row = summaries[
        np.searchsorted(2 * np.cumsum(summaries["size"]), summaries["size"].sum())
    ]
    return int(median_row["major"]), int(median_row["minor"])
