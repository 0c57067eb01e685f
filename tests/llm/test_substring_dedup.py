"""Tests for substring deduplication against a sequential sliding-window reference."""

import hashlib
import random

import pytest

from shelfrank.llm import queries
from shelfrank.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    sort_rows,
    random_words,
    read_parquet_rows,
    with_colliding_columns,
)


def reference_substring_dedup(
    rows: list[tuple], window: int
) -> dict[int, tuple[int, list[bytes]]]:
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        result[doc_id] = len(words), [
            word for i, word in enumerate(words) if i not in removed
        ]
    return result


@pytest.mark.parametrize("window", [1, 5, 20])
def test_finds_duplicate_substrings_at_every_offset(spark, window):
    rng = random.Random(window)
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 90,
        "tic tac\n" * 40,
        " ".join(random_words(rng, 30_000, 2)),
    ]
    for length in (window - 1, window, window + 1, 3 * window):
        for offset in range(12):
            passage = random_words(rng, length)
            texts += [
                " ".join(random_words(rng, n) + passage + random_words(rng, n % 3))
                for n in (offset, 7)
            ]
    rows = list(
        zip(rng.sample(range(-(2**40), 2**40), 2 * len(texts)), texts + texts[:20])
    )
    result = remove_duplicate_substrings(
        documents(spark, rows), window, shard_bytes=15_000
    ).collect()
    assert {
        row.doc_id: (row.n_words, (row.text or "").encode().split()) for row in result
    } == reference_substring_dedup(rows, window)
    assert all(
        row.n_removed == sum(span.length for span in row.repeats) for row in result
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    docs = documents(
        spark, [(1, "a b c d e"), (2, " x\ty a  b c\nd z\n\nc d e "), (3, None)]
    )
    first, second, third = (
        remove_duplicate_substrings(with_colliding_columns(docs, "N_WORDS"), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert (first.text, second.text, third.text) == ("a b c d e", " x\ty z\n\n", None)
    assert [tuple(span) for span in second.repeats] == [(2, 4), (7, 3)]
    assert (second.n_words, second.n_removed, second.shard, second["a.b"]) == (
        10,
        7,
        "shard",
        "a.b",
    )


def test_keeps_first_occurrence_and_orders_null_ids_last(spark):
    docs = documents(
        spark, [(None, "a b"), (5, "a b"), (7, "c d"), (7, "c d"), (None, "e f")]
    )
    deduplicated_df = remove_duplicate_substrings(docs, window=2).select(
        "doc_id", "text"
    )
    assert collect_sorted(deduplicated_df) == sort_rows(
        [(None, ""), (5, "a b"), (7, "c d"), (7, ""), (None, "e f")]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_query_matches_reference_digests_and_scans_input_once(spark, medium_dir):
    expected = reference_substring_dedup(
        read_parquet_rows(medium_dir, "documents", "doc_id", "text"), 20
    )
    result = queries.substring_dedup(spark, medium_dir).drop("repeats")
    assert collect_sorted(result) == sort_rows(
        (
            doc_id,
            n,
            n - len(remaining_words),
            hashlib.sha256(b" ".join(remaining_words)).hexdigest(),
        )
        for doc_id, (n, remaining_words) in expected.items()
    )
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
