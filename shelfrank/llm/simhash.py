"""Near-duplicate detection with SimHash fingerprints, matched through Golay-code keys."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    least,
    struct,
)
from xxhash import xxh64_intdigest

from shelfrank.llm import golay
from shelfrank.llm.components import connected_components, merge_labels
from shelfrank.llm.rows import (
    Columns,
    with_computed_columns,
    attach_sparse,
    row_key,
    temp_column_name,
)
from shelfrank.llm.words import WHITESPACE_LOWERCASE_TABLE, TokenizedTexts, run_starts
from shelfrank.operators.partitioning import (
    bucket,
    by_tile,
    each_of,
    find_hot_keys,
    n_pieces,
    parallelism,
    with_salt_counts,
)
from shelfrank.sources.scratch import materialize

SHINGLE_SEED = 42

# Target number of (fingerprint, routing key) rows per task; each expands to about six join keys in the task.
TILE_ROUTES = 150_000

# Number of bucket members each fingerprint is compared with before already-connected pairs are skipped.
_INITIAL_COMPARISONS = 8

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_fingerprints(
    docs: DataFrame, shingle: int = 4, text: str = "text"
) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bits set in more than half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle`` words is treated as
    a single shingle. Null texts and texts without words get a fingerprint of zero.
    """
    if shingle < 1:
        raise ValueError("shingle must be at least 1")
    return with_computed_columns(
        docs, partial(_compute_fingerprints, shingle), "fingerprint bigint", text
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
    bucket_rows: int = 8192,
) -> DataFrame:
    """Return each row's integer id, its ``fingerprint`` and ``component_id``, the smallest id in its group.

    Fingerprints within a Hamming distance of ``max_distance`` (at most four) are linked, and each connected
    component is a group. No link is missed. Identical fingerprints are deduplicated first. A routing key with more
    than ``bucket_rows`` fingerprints is salted, and each pair of salts is compared in a separate task.

    Texts without words form a group like any other. Duplicate rows and rows that share an id are each returned in
    the group of their own text. Rows with a null id can link other rows but never supply the ``component_id``, which
    is null if all ids in the group are null. A long text is hashed whole in a single task. Empty input returns no
    rows, and other columns are ignored.
    """
    members_df = _assign_groups(
        docs, shingle, max_distance, id_column, text, bucket_rows
    )
    return members_df.select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
    bucket_rows: int = 8192,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls sorted last. Ties on id are broken by a hash of the text, and
    any remaining ties are broken arbitrarily. Retained rows are not shuffled.
    """
    members_df = _assign_groups(
        docs, shingle, max_distance, id_column, text, bucket_rows
    )
    leader_counts_df = members_df.groupBy("key").agg(
        count_if(col("key") == col("leader")).alias("n_leading")
    )
    duplicate_keys_df = materialize(leader_counts_df.filter("n_leading != 1"))
    key = row_key(id_column, text)
    leader_count_column = temp_column_name()
    key_column = temp_column_name()
    flagged_df = attach_sparse(docs, key, duplicate_keys_df, leader_count_column)
    deduplicated_df = flagged_df.filter(isnull(leader_count_column))

    # dropDuplicates shuffles whole rows again, so apply it only to leader rows that actually occur more than once.
    if not duplicate_keys_df.filter("n_leading > 1").isEmpty():
        duplicate_leaders_df = flagged_df.filter(
            col(leader_count_column) > 1
        ).withColumn(key_column, key)
        deduplicated_df = deduplicated_df.union(
            duplicate_leaders_df.dropDuplicates([key_column]).drop(key_column)
        )
    return deduplicated_df.drop(leader_count_column)


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all pairs within ``max_distance``."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")
    routed_df = fingerprints.select("fingerprint").mapInArrow(
        _explode_routing_keys, "fingerprint bigint, route int"
    )
    hot_keys_df = find_hot_keys(routed_df, ["route"], bucket_rows)
    n_rows = golay.MAX_ROUTES * fingerprints.count()
    if hot_keys_df is not None:
        n_rows += (
            bucket_rows
            * hot_keys_df.agg(F.sum(col("pieces") * (col("pieces") - 1))).first()[0]
        )
    n_tiles = max(parallelism(routed_df), n_pieces(n_rows, TILE_ROUTES))

    replicated_df = with_salt_counts(routed_df, hot_keys_df, "route").withColumn(
        "partner", each_of(col("pieces"))
    )
    salt = bucket("fingerprint", col("pieces"))
    salted_key = struct("route", least(salt, "partner"), greatest(salt, "partner"))
    tiled_df = replicated_df.select(
        "fingerprint", "route", bucket(salted_key, n_tiles).alias("tile")
    )
    tiles = by_tile(tiled_df, n_tiles)
    return tiles.applyInArrow(
        lambda tile: _find_spanning_links(tile, max_distance),
        "node bigint, other bigint",
    )


def _assign_groups(
    docs: DataFrame,
    shingle: int,
    max_distance: int,
    id_column: str,
    text: str,
    bucket_rows: int,
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the smallest key in its group as ``leader``."""
    keyed_df = docs.select(
        row_key(id_column, text).alias("key"), col(text).alias("text")
    )
    fingerprints_df = materialize(with_fingerprints(keyed_df, shingle).drop("text"))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(_min_key_nulls_last().alias("key"))
    )
    roots_df = connected_components(
        link_similar_fingerprints(distinct_df, max_distance, bucket_rows)
    ).toDF("fingerprint", "root")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    leaders_df = materialize(
        components_df.groupBy("root").agg(_min_key_nulls_last().alias("leader"))
    )
    return fingerprints_df.join(
        components_df.drop("key").join(leaders_df, "root"), "fingerprint"
    )


def _min_key_nulls_last() -> Column:
    return F.min(struct(col("key.id").isNull().alias("lacks_id"), "key"))["key"]


def _compute_fingerprints(shingle: int, texts: pa.Array) -> Columns:
    words = TokenizedTexts(texts, WHITESPACE_LOWERCASE_TABLE)
    is_short = (words.counts > 0) & (words.counts < shingle)
    shingle_starts = np.append(
        words.phrase_starts(shingle), words.bounds[:-1][is_short]
    )
    text_indices = words.owner[shingle_starts]
    shingles = words.phrases(
        shingle_starts, np.minimum(words.counts, shingle)[text_indices]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8", len(shingle_starts)
    )
    # A histogram per byte needs one eighth as many passes as counting each bit separately.
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return {"fingerprint": np.packbits(majority_bits, bitorder="little").view("<i8")}


def _explode_routing_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, routing_keys = golay.compute_routing_keys(
            batch["fingerprint"].to_numpy()
        )
        yield pa.record_batch(
            {
                "fingerprint": batch["fingerprint"].take(row_indices),
                "route": routing_keys.astype(np.int32),
            }
        )


def _find_spanning_links(tile: pa.Table, max_distance: int) -> pa.Table:
    """Self-join a tile's fingerprints on their keys, verify Hamming distances, and return a spanning forest's edges."""
    fingerprints, node_ids = np.unique(
        tile["fingerprint"].to_numpy(), return_inverse=True
    )
    node_ids, routing_keys = np.divmod(
        np.unique(node_ids << 32 | tile["route"].to_numpy()), 2**32
    )
    row_indices, keys = golay.expand_routing_keys(fingerprints[node_ids], routing_keys)
    order = np.argsort(keys)
    members = node_ids[row_indices[order]]
    keys = keys[order]

    next_indices = np.arange(1, len(keys) + 1)
    bucket_ends = _run_ends(keys)
    initial_stops = np.minimum(bucket_ends, next_indices + _INITIAL_COMPARISONS)
    labels = _union_close_pairs(
        np.arange(len(fingerprints)),
        fingerprints,
        members,
        next_indices,
        initial_stops,
        max_distance,
    )

    # Most of a large bucket of near-duplicates is connected by now, so only cross-component pairs remain to compare.
    in_large_bucket = np.isin(keys, keys[initial_stops < bucket_ends])
    members = members[in_large_bucket]
    keys = keys[in_large_bucket]
    members = members[np.lexsort((labels[members], keys))]
    labels = _union_close_pairs(
        labels,
        fingerprints,
        members,
        _run_ends(keys, labels[members]),
        _run_ends(keys),
        max_distance,
    )
    return pa.table({"node": fingerprints, "other": fingerprints[labels]}).filter(
        fingerprints != fingerprints[labels]
    )


def _union_close_pairs(
    labels: np.ndarray,
    fingerprints: np.ndarray,
    members: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Compare each member with those in its range [``start``, ``stop``) and union pairs within ``max_distance``."""
    member_fingerprints = fingerprints[members]
    active = np.flatnonzero(start < stop)
    candidates, edges, n_edges = start[active], [], 0
    while len(active):
        is_close = (
            np.bitwise_count(
                (member_fingerprints[active] ^ member_fingerprints[candidates]).view(
                    np.uint64
                )
            )
            <= max_distance
        )
        edges.append(members[np.stack([active[is_close], candidates[is_close]])])
        n_edges += edges[-1].shape[1]
        has_more = candidates + 1 < stop[active]
        active = active[has_more]
        candidates = candidates[has_more] + 1
        if n_edges > len(labels) or not len(active):
            labels = merge_labels(labels, *np.hstack(edges))
            edges = []
            n_edges = 0
    return labels


def _run_ends(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal keys."""
    bounds = np.append(run_starts(*sorted_keys), len(sorted_keys[0]))
    return np.repeat(bounds[1:], np.diff(bounds))
