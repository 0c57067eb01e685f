"""Detect benchmark passages in training documents by winnowing.

Within each window of words, only the k-gram with the smallest hash is kept as a fingerprint
(Schleimer, Wilkerson and Aiken, 2003). Equal windows select the same k-gram, so joining documents to benchmark
items on fingerprint finds every shared window. Each hit is expanded to the full windows that selected it, and their
words are part of the same join key. The result is therefore exact despite hash collisions.

A window is compared once per document, however often it occurs there and however many items share it. Its positions
and its items are aggregated separately, which avoids their cross product.

Most documents share nothing with a benchmark. A membership filter (``Sieve``) of its fingerprints rules them out
map-side, so only the few candidate documents go through the joins and the full corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    struct,
    xxhash64,
)

from shelfrank import limits
from shelfrank.functions.arrays import flatten_list_array, lengths, ranges
from shelfrank.llm.rows import (
    Columns,
    with_computed_columns,
    attach,
    row_key,
    text_batch_slices,
    temp_column_name,
)
from shelfrank.llm.sieve import Sieve
from shelfrank.llm.words import (
    PUNCTUATION_LOWERCASE_TABLE,
    SPANS_TYPE,
    TokenizedTexts,
    mix64,
)
from shelfrank.operators.partitioning import (
    ROWS_PER_TASK,
    find_hot_keys,
    n_pieces,
    salted_join,
)
from shelfrank.sources.scratch import materialize

# Caps the membership filter at 8 MB, regardless of benchmark size.
SIEVE_CELLS = 2**20

_CANDIDATES_DDL = "array<struct<fingerprint: bigint, size: bigint, words: binary, positions: array<bigint>>>"
_ITEM_WINDOWS_DDL = "fingerprint bigint, sized_fingerprint bigint, size bigint, words binary, item_id string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 7,
    min_percent: float = 5,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Flag the words of each document that are part of ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. An item shorter than a window must match in full. Words are split on
    all non-alphanumeric ASCII characters, and A-Z is lowercased. ``gram`` only affects performance.

    Adds ``n_words``, ``n_hit``, ``hit_spans``, the sorted ``item_ids`` as strings, and ``contaminated``, which is true
    if at least one word and at least ``min_percent`` of all words match. Existing columns with those names are
    replaced. Every row is returned and evaluated on its own text, regardless of its id; a null text has no words.
    Items without words match nothing, duplicate items are listed once, and an item with a null id matches but is not
    listed. A long text is searched in full within one task. An empty table yields no rows, and an empty benchmark
    yields no hits.
    """
    if min(window, gram) < 1:
        raise ValueError("window and gram must be at least 1")
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    windows, item_sets = _build_benchmark_index(
        items.mapInArrow(
            partial(_extract_item_windows, window, gram), _ITEM_WINDOWS_DDL
        )
    )
    sizes = sorted(size for (size,) in windows.select("size").distinct().collect())
    fingerprints = windows.select(
        explode(array("fingerprint", "sized_fingerprint")).alias("hash")
    )

    key = row_key(id_column, text)
    temp_col = temp_column_name()
    find_candidates = partial(
        _find_candidate_windows,
        temp_col,
        sizes,
        gram,
        Sieve.of(fingerprints, "hash", SIEVE_CELLS),
    )
    scanned = with_computed_columns(
        docs, find_candidates, f"n_words bigint, {temp_col} {_CANDIDATES_DDL}", text
    )
    is_candidate = F.size(temp_col) > 0
    candidates = materialize(scanned.filter(is_candidate))
    matches = candidates.select(key.alias("key"), inline(temp_col)).join(
        windows, ["fingerprint", "size", "words"]
    )
    annotated = attach(
        candidates.drop(temp_col), key, _findings(matches, item_sets), temp_col
    )
    annotated = with_computed_columns(
        annotated,
        _compute_hit_spans,
        f"n_hit bigint, hit_spans {SPANS_TYPE}",
        text,
        col(temp_col)["occurrences"],
    )
    annotated = annotated.withColumn(
        "item_ids", coalesce(col(temp_col)["item_ids"], array())
    ).drop(temp_col)

    # Rescanning the non-candidate documents is cheaper than materializing them.
    no_hit_defaults = {"n_hit": lit(0), "hit_spans": array(), "item_ids": array()}
    result = annotated.union(
        scanned.filter(~is_candidate).drop(temp_col).withColumns(no_hit_defaults)
    )
    n_hit = col("n_hit")
    return result.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    )


def winnow(hashes: np.ndarray, window_starts: np.ndarray, n_grams: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each window of ``n_grams`` hashes; ties go to the first."""
    min_hashes = hashes.copy()
    min_offsets = np.zeros(len(hashes), np.int32)
    for shift in range(1, n_grams):
        np.copyto(
            min_offsets[:-shift], shift, where=hashes[shift:] < min_hashes[:-shift]
        )
        np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
    is_selected = np.zeros(len(hashes), bool)
    is_selected[window_starts + min_offsets[window_starts]] = True
    return np.flatnonzero(is_selected)


def _build_benchmark_index(item_windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct windows, each with a hash of its item set as ``listing``, and the item ids per listing."""
    item_windows, window_cols = (
        materialize(item_windows.distinct()),
        item_windows.drop("item_id").columns,
    )
    digest = struct(
        *(
            bit_xor(xxhash64(lit(half), "item_id")).alias(half)
            for half in ("high", "low")
        )
    )
    windows = materialize(
        item_windows.groupBy(*window_cols).agg(digest.alias("listing"))
    )
    return windows, materialize(
        item_windows.join(windows, window_cols).select("listing", "item_id").distinct()
    )


def _findings(shared: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate the ``occurrences`` and ``item_ids`` of the matched windows by document key."""
    occurrences = collect_set(struct("size", "positions")).alias("occurrences")
    hits = materialize(
        shared.groupBy("key").agg(occurrences, collect_set("listing").alias("listings"))
    )
    doc_listings = hits.select("key", explode("listings").alias("listing"))
    max_items = listings.groupBy("listing").count().agg(F.max("count")).first()[0] or 1
    hot_keys = find_hot_keys(
        doc_listings,
        ["listing"],
        min(limits.GROUP_ROWS.of(hits), n_pieces(ROWS_PER_TASK, max_items)),
    )
    items_by_doc = salted_join(
        doc_listings, listings, "listing", hot_keys, deal_by="key"
    ).groupBy("key")
    item_ids = items_by_doc.agg(array_sort(collect_set("item_id")).alias("item_ids"))
    return hits.join(item_ids.hint("merge"), "key").select(
        "key", struct("occurrences", "item_ids")
    )


def _window_fingerprints(
    hashes: np.ndarray, window_starts: np.ndarray, n_grams: int
) -> np.ndarray:
    """Return the minimum hash of each window."""
    return np.minimum.reduce(
        [hashes[window_starts + shift] for shift in range(n_grams)]
    )


def _hash_with_size(fingerprints: np.ndarray, size: int) -> np.ndarray:
    return mix64(fingerprints + np.uint64(size)).view(np.int64)


def _extract_item_windows(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_batch_slices(batch["text"])
    ):
        words = TokenizedTexts(items["text"], PUNCTUATION_LOWERCASE_TABLE)
        window_sizes = np.minimum(words.counts, window)
        for size in np.unique(window_sizes[window_sizes > 0]).tolist():
            k = min(gram, size)
            starts = ranges(
                words.bounds[:-1],
                np.where(window_sizes == size, words.counts - size + 1, 0),
            )
            fingerprints = _window_fingerprints(
                words.rolling_hashes(k), starts, size - k + 1
            )
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints.view(np.int64),
                    "sized_fingerprint": _hash_with_size(fingerprints, size),
                    "size": np.full(len(starts), size),
                    "words": list(words.phrases(starts, size)),
                    "item_id": items["item_id"].take(words.owner[starts]),
                }
            )


def _find_candidate_windows(
    name: str, sizes: list[int], gram: int, sieve: Sieve, texts: pa.Array
) -> Columns:
    """Return each text's ``n_words`` and, in column ``name``, its distinct windows whose fingerprint passes the filter."""
    words = TokenizedTexts(texts, PUNCTUATION_LOWERCASE_TABLE)
    candidates = [defaultdict(list) for _ in words.texts]
    for k in {min(gram, size) for size in sizes}:
        hashes = words.rolling_hashes(k)
        sizes_for_k = [size for size in sizes if min(gram, size) == k]
        # A window's minimum k-gram is also the minimum of a shorter window inside it, so the smallest size covers all.
        selected = winnow(
            hashes, words.phrase_starts(sizes_for_k[0]), sizes_for_k[0] - k + 1
        )
        hits = selected[sieve.may_hold(hashes[selected].view(np.int64))]
        for size in sizes_for_k:
            starts, fingerprints = _expand_hits_to_windows(
                words,
                hashes,
                hits[sieve.may_hold(_hash_with_size(hashes[hits], size))],
                size,
                k,
            )
            doc_indices = words.owner[starts]
            locations = (
                doc_indices.tolist(),
                (starts - words.bounds[doc_indices]).tolist(),
            )
            for row, position, fingerprint, phrase in zip(
                *locations, fingerprints.tolist(), words.phrases(starts, size)
            ):
                candidates[row][fingerprint, size, phrase].append(position)
    return {
        "n_words": words.counts,
        name: [
            [(*window, positions) for window, positions in doc_windows.items()]
            for doc_windows in candidates
        ],
    }


def _expand_hits_to_windows(
    words: TokenizedTexts, hashes: np.ndarray, hits: np.ndarray, size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and fingerprints of the windows of ``size`` words whose minimum k-gram is one of the hits."""
    doc_indices = words.owner[hits]
    min_starts = np.maximum(hits + k - size, words.bounds[doc_indices])
    counts = np.maximum(
        np.minimum(hits, words.bounds[doc_indices + 1] - size) - min_starts + 1, 0
    )
    candidate_starts = ranges(min_starts, counts)
    starts = np.unique(
        candidate_starts[
            _window_fingerprints(hashes, candidate_starts, size - k + 1)
            == np.repeat(hashes[hits], counts)
        ]
    )
    return starts, _window_fingerprints(hashes, starts, size - k + 1).view(np.int64)


def _compute_hit_spans(texts: pa.Array, occurrences: pa.Array) -> Columns:
    words = TokenizedTexts(texts, PUNCTUATION_LOWERCASE_TABLE)
    sizes, positions = pc.list_flatten(occurrences).flatten()
    doc_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(occurrences).fill_null(0)
    )
    starts = np.repeat(
        words.bounds[doc_indices], lengths(positions)
    ) + flatten_list_array(positions)
    spans, n_hit = words.spans(
        *words.merge(starts, starts + np.repeat(sizes.to_numpy(), lengths(positions)))
    )
    return {"n_hit": n_hit, "hit_spans": spans}
