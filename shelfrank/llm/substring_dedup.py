"""Substring deduplication using fixed-block anchors.

Every document is split into non-overlapping blocks of half a window, so the first occurrence of any
repeated window contains a whole block. The job makes three passes over a single shuffle of the texts:

1. Probe. Blocks are indexed by hash, and the rolling hash at every word is looked up in that index.
2. Extend. Each hit is extended to the full windows around it. All hits on a block are compared at once, by
   window digest, because pairwise comparison would be quadratic in a passage's frequency.
3. Cut. Windows with an earlier occurrence are merged into maximal repeats and removed from the text.

Texts are partitioned into *shards* and hashes into *buckets*; both are bounded in size and grow in number with the
corpus. A shard sends each hash only once, so a passage found in a third of all documents does not skew its bucket.
Messages between shards and buckets go through a ``Relay``, so their row count grows only in line with the corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from shelfrank.functions.arrays import ranges, batch_slices, starts
from shelfrank.llm.relay import Relay
from shelfrank.llm.rows import temp_column_name
from shelfrank.llm.words import (
    WHITESPACE_TABLE,
    SPANS_TYPE,
    TokenizedTexts,
    to_binary_array,
    get_bytes_and_offsets,
    run_starts,
)
from shelfrank.operators.partitioning import by_tile, n_pieces, parallelism

# A probe packs 30 hash bits (in addition to those that select its bucket) with these two flag bits.
_IS_BLOCK, _OCCURS_TWICE = 1, 2

# Layout of a window's 128-bit digest: "high" and "low" are compared, and "route" selects the bucket.
_DIGEST_DTYPE = np.dtype([("high", "<u8"), ("low", "<u4"), ("route", "<u4")])

_PROBES_DDL = "shard int, bucket int, probes binary"
_HITS_DDL = "shard int, bucket int, n_probes bigint, hits binary"
_WINDOWS_DDL = "shard int, bucket int, high binary, low binary, ids binary, positions binary, repeated binary"
_REPEATED_DDL = "shard int, bucket int, repeated binary"
_RESULTS_DDL = f"n_words bigint, n_removed bigint, repeats {SPANS_TYPE}"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text: str = "text",
    shard_bytes: int = 6 * 2**20,
    fan_out: int = 4096,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` consecutive words that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller integer id, or starts earlier in the same document.
    Words are split on ASCII whitespace and compared exactly; the remaining text keeps its spacing. Adds ``n_words``,
    ``n_removed`` and ``repeats`` (the maximal spans of removed words), replacing existing columns with those names.

    Every row is returned with its other columns. Null, empty and short texts are unchanged. Null ids sort last,
    and ties on id are broken by a hash of the text, so one copy of a duplicated row keeps its words. A long text
    is never split across shards, and empty input returns no rows. ``shard_bytes`` is the target text size per
    task and ``fan_out`` is the maximum number of rows a task sends; neither affects the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    content = col(text).cast("string")
    doc_id = col(id_column).cast("bigint")
    n_bytes = docs.agg(F.sum(octet_length(content))).first()[0] or 0
    n_shards = max(parallelism(docs), n_pieces(n_bytes, shard_bytes))
    search = _AnchorSearch(window, n_buckets=n_shards)

    # Shards are ranges of the tie-breaking hash, so ordering by shard number breaks ties consistently across shards.
    tiebreaker = shiftrightunsigned(xxhash64(doc_id, content), 1)
    internal_columns = {
        "id": coalesce(doc_id, lit(2**63 - 1)),
        "tie": tiebreaker,
        "shard": shiftright(shiftright(tiebreaker, 32) * n_shards, 31).cast("int"),
        "text": content,
    }
    passthrough_columns = docs.drop(text).columns
    passthrough_aliases = [f"carried_{i}" for i in range(len(passthrough_columns))]
    sharded_df = docs.select(
        "*", *(column.alias(temp_column_name()) for column in internal_columns.values())
    ).drop(text)
    sharded_df = sharded_df.toDF(*passthrough_aliases, *internal_columns)

    def create_relay(origin: str, destination: str, ddl: str) -> Relay:
        return Relay.between(origin, destination, ddl, n_shards, fan_out)

    def group_by_shard() -> GroupedData:
        return by_tile(sharded_df, n_shards, "shard")

    def process_requests(
        requests_df: DataFrame, outbound: Relay, handler: Callable, inbound: Relay
    ) -> GroupedData:
        responses_df = outbound.deliver(requests_df).applyInArrow(
            lambda messages: inbound.send(handler(outbound.receive(messages))),
            inbound.ddl,
        )
        return inbound.deliver(responses_df)

    probe_relay = create_relay("shard", "bucket", _PROBES_DDL)
    hit_relay = create_relay("bucket", "shard", _HITS_DDL)
    window_relay = create_relay("shard", "bucket", _WINDOWS_DDL)
    repeat_relay = create_relay("bucket", "shard", _REPEATED_DDL)
    probes_df = group_by_shard().applyInArrow(
        lambda shard: probe_relay.send(search.probe(shard)), probe_relay.ddl
    )
    shards_with_hits = group_by_shard().cogroup(
        process_requests(probes_df, probe_relay, _find_hits, hit_relay)
    )
    windows_df = shards_with_hits.applyInArrow(
        lambda shard, messages: window_relay.send(
            search.extend(shard, hit_relay.receive(messages))
        ),
        window_relay.ddl,
    )
    shards_with_repeats = group_by_shard().cogroup(
        process_requests(
            windows_df, window_relay, _find_duplicate_windows, repeat_relay
        )
    )
    results_schema = StructType.fromDDL(_RESULTS_DDL)
    schema = StructType(
        [*sharded_df.select(*passthrough_aliases, "text").schema, *results_schema]
    ).toNullable()
    deduplicated_df = shards_with_repeats.applyInArrow(
        lambda shard, messages: search.cut(shard, repeat_relay.receive(messages)),
        schema,
    )

    alias_iter = iter(passthrough_aliases)
    column_mapping = [
        (name, next(alias_iter) if name in passthrough_columns else "text")
        for name in docs.columns
    ]
    restored_columns = [
        col(source).alias(name)
        for name, source in column_mapping
        if name.lower() not in results_schema.names
    ]
    return deduplicated_df.select(*restored_columns, *results_schema.names)


@dataclass(frozen=True)
class _AnchorSearch:
    """The three passes over a shard. Each pass sorts the shard first so that word positions are consistent."""

    window: int
    n_buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, shard: pa.Table) -> pa.Table:
        """Send each distinct rolling hash to its bucket, flagging those that are also block hashes."""
        words = TokenizedTexts(_sort_shard(shard)["text"], WHITESPACE_TABLE)
        probes = _deduplicate_probes(self._probes(words))
        return _pack_by_bucket(shard, probes >> 32, probes=probes.astype(np.uint32))

    def extend(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        """Extend the hits to full windows and send the shard's first occurrence of each window to its bucket."""
        shard = _sort_shard(shard)
        words = TokenizedTexts(shard["text"], WHITESPACE_TABLE)
        cumulative_hits = np.cumsum(
            np.bincount(self._hits(words, responses) + 1, minlength=len(words) + 1)
        )
        positions = words.phrase_starts(self.window)
        positions = positions[
            cumulative_hits[positions + self.block] > cumulative_hits[positions]
        ]
        digests = np.empty(len(positions), _DIGEST_DTYPE)
        for batch in batch_slices(len(positions), 2**16):
            phrases = words.phrases(positions[batch], self.window)
            digests[batch] = np.frombuffer(
                b"".join(map(xxh3_128_digest, phrases)), _DIGEST_DTYPE
            )

        first_rows = np.sort(_first_row_per_digest(digests["high"], digests["low"]))
        first_rows = first_rows[
            np.argsort(digests["route"][first_rows] % self.n_buckets, kind="stable")
        ]
        messages = _pack_by_bucket(
            shard,
            digests["route"][first_rows] % self.n_buckets,
            high=digests["high"][first_rows],
            low=digests["low"][first_rows],
            ids=shard["id"].to_numpy()[words.owner[positions[first_rows]]],
            positions=positions[first_rows].astype(np.int32),
        )
        # Duplicates within the shard are already resolved. They are only passed through, split evenly across messages.
        local_duplicates = np.delete(positions, first_rows).astype(np.int32)
        split_offsets = (
            np.arange(len(messages) + 1)
            * len(local_duplicates)
            // max(1, len(messages))
        )
        return messages.append_column(
            "repeated", to_binary_array(local_duplicates, split_offsets)
        )

    def cut(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        """Merge the duplicate windows and remove their words, including trailing whitespace."""
        shard = _sort_shard(shard)
        words = TokenizedTexts(shard["text"], WHITESPACE_TABLE)
        duplicate_positions = _unpack_values(responses, "repeated", np.int32)[0].astype(
            np.int64
        )
        span_starts, span_stops = words.merge(
            duplicate_positions, duplicate_positions + self.window
        )
        text_indices = words.owner[span_starts]
        reaches_end = span_stops == words.bounds[text_indices + 1]
        byte_starts = words.byte_positions(span_starts)
        byte_ends = words.byte_positions(span_stops - reaches_end)
        cut_offsets = [[0] for _ in words.texts]
        for text_index, start, end, is_last in zip(
            text_indices, byte_starts, byte_ends, reaches_end
        ):
            cut_offsets[text_index] += [
                start,
                len(words.texts[text_index]) if is_last else end,
            ]
        deduplicated_texts = [
            b"".join(
                text[start:end]
                for start, end in zip(offsets[::2], [*offsets[1::2], None])
            )
            for text, offsets in zip(words.texts, cut_offsets)
        ]
        repeats, n_removed = words.spans(span_starts, span_stops)
        passthrough = shard.drop_columns(["id", "tie", "shard", "text"])
        texts = pa.array(
            deduplicated_texts,
            shard["text"].type,
            mask=shard["text"].is_null().to_numpy(),
        )
        result_columns = {
            "text": texts,
            "n_words": words.counts,
            "n_removed": n_removed,
            "repeats": repeats,
        }
        return pa.table(
            dict(zip(passthrough.column_names, passthrough.columns)) | result_columns
        )

    def _probes(self, words: TokenizedTexts) -> np.ndarray:
        """Encode each block-length n-gram with its bucket in the high 32 bits and its probe in the low 32 bits."""
        positions = words.phrase_starts(self.block)
        hashes = words.rolling_hashes(self.block)[positions]
        is_block = (positions - words.bounds[words.owner[positions]]) % self.block == 0
        buckets = (hashes >> 32) * np.uint64(self.n_buckets) >> 32
        return buckets << 32 | hashes & np.uint64(0xFFFFFFFC) | is_block

    def _hits(self, words: TokenizedTexts, responses: pa.Table) -> np.ndarray:
        """Return the word positions where an anchor starts, decoded from the buckets' bitmaps (one bit per probe)."""
        probes = self._probes(words)
        responses = responses.sort_by("bucket")
        bitmaps, n_bytes = _unpack_values(responses, "hits", np.uint8)
        flags = np.unpackbits(bitmaps).view(bool)[
            ranges(8 * starts(n_bytes), responses["n_probes"].to_numpy())
        ]
        anchors = _deduplicate_probes(probes)[flags]
        is_hit = pc.is_in(probes >> 2, pa.array(anchors >> 2)).to_numpy(
            zero_copy_only=False
        )
        return words.phrase_starts(self.block)[is_hit]


def _find_hits(bucket: pa.Table) -> pa.Table:
    """Flag the probes that match an anchor: a block whose words occur in at least one other position."""
    probes, sizes = _unpack_values(bucket, "probes", np.uint32)
    distinct_probes = _deduplicate_probes(probes)
    anchors = distinct_probes[distinct_probes & 3 == _IS_BLOCK | _OCCURS_TWICE]
    is_hit = pc.is_in(probes >> 2, pa.array(anchors >> 2)).to_numpy(
        zero_copy_only=False
    )
    bounds = np.append(0, np.cumsum((sizes + 7) // 8))
    flags = np.zeros(8 * bounds[-1], bool)
    flags[ranges(8 * bounds[:-1], sizes)] = is_hit
    hits = to_binary_array(np.packbits(flags), bounds)
    return pa.table(
        {
            "shard": bucket["shard"],
            "bucket": bucket["bucket"],
            "n_probes": sizes,
            "hits": hits,
        }
    )


def _find_duplicate_windows(bucket: pa.Table) -> pa.Table:
    """Return, for each shard, the positions of its windows that have an earlier occurrence."""
    (high, sizes), (low, _) = _unpack_values(bucket, "high", np.uint64), _unpack_values(
        bucket, "low", np.uint32
    )
    ids = _unpack_values(bucket, "ids", np.int64)[0]
    positions = _unpack_values(bucket, "positions", np.int32)[0]
    is_duplicate = np.ones(len(ids), bool)
    is_duplicate[
        _first_row_per_digest(
            high, low, ids, np.repeat(bucket["shard"].to_numpy(), sizes)
        )
    ] = False
    cross_shard_duplicates = to_binary_array(
        positions[is_duplicate],
        np.append(0, np.cumsum(is_duplicate)[np.cumsum(sizes) - 1]),
    )
    all_duplicates = pc.binary_join_element_wise(
        cross_shard_duplicates, bucket["repeated"].cast(pa.binary()), b""
    )
    return pa.table(
        {
            "shard": bucket["shard"],
            "bucket": bucket["bucket"],
            "repeated": all_duplicates,
        }
    )


def _sort_shard(shard: pa.Table) -> pa.Table:
    return shard.sort_by([("id", "ascending"), ("tie", "ascending")])


def _deduplicate_probes(probes: np.ndarray) -> np.ndarray:
    """Return one probe per hash in sorted order, combining the flags of all its occurrences."""
    probes = np.sort(probes)
    probes[1:][probes[1:] >> 2 == probes[:-1] >> 2] |= _OCCURS_TWICE
    return np.bitwise_or.reduceat(probes, run_starts(probes >> 2))


def _first_row_per_digest(
    high: np.ndarray, low: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return the index of the first row for each digest, ordered by ``sort_keys`` and then by row index."""
    order = np.lexsort((*reversed(sort_keys), low, high))
    return order[run_starts(high[order], low[order])]


def _pack_by_bucket(
    shard: pa.Table, sorted_buckets: np.ndarray, **payloads: np.ndarray
) -> pa.Table:
    """Return one row for each bucket the shard has data for, with the values packed into binary columns."""
    bucket_starts = run_starts(sorted_buckets)
    routing_columns = {
        "shard": pa.repeat(shard["shard"][0], len(bucket_starts)),
        "bucket": sorted_buckets[bucket_starts].astype(np.int32),
    }
    bounds = np.append(bucket_starts, len(sorted_buckets))
    return pa.table(
        routing_columns
        | {name: to_binary_array(values, bounds) for name, values in payloads.items()}
    )


def _unpack_values(
    messages: pa.Table, column_name: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of a packed binary column and the number of values in each message."""
    data, bounds = get_bytes_and_offsets(messages[column_name].combine_chunks())
    return data.view(dtype), np.diff(bounds) // np.dtype(dtype).itemsize
