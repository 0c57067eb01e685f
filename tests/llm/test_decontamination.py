"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm import decontamination, queries, queries_sql
from shelfrank.llm.decontamination import find_contamination, winnow
from tests.comparing import assert_same_rows, run_sql
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    sort_rows,
    random_words,
    with_colliding_columns,
)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_overlap(text: str | None, items: list[tuple], window: int) -> tuple:
    def tokenize(content):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").encode().lower()
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = tokenize(item)
        size = min(window, len(item_words))
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            i
            for i in range(len(words) - size + 1)
            if tuple(words[i : i + size]) in windows
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        0 < len(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@given(st.lists(st.integers(0, 5), min_size=4, max_size=30), st.integers(1, 4))
def test_winnow_selects_leftmost_minimum_per_window(hashes, width):
    starts = np.arange(len(hashes) - width + 1)
    expected = {
        start + int(np.argmin(hashes[start : start + width])) for start in starts
    }
    assert set(winnow(np.array(hashes, np.uint64), starts, width)) == expected


@pytest.mark.parametrize("gram", [2, 7])
def test_finds_items_of_any_length_at_any_position(spark, gram):
    rng = random.Random(gram)
    passages = [
        random_words(rng, n, 6 if n > 4 else 500) for n in [*range(1, 16), 30, 60]
    ] + [["ho"] * 40]
    items = [
        *enumerate(" ".join(words) for words in passages),
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, "nameless item"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a Nameless, item",
        "ho " * 3000,
        " ".join(random_words(rng, 20_000, 6)),
    ]
    for words in passages * 4:
        excerpt = words[rng.randrange(3) : len(words) - rng.randrange(2)]
        prefix = random_words(rng, rng.randrange(9), 6)
        suffix = random_words(rng, rng.randrange(300))
        texts.append(", ".join(prefix + excerpt + suffix).upper())
    rows = [*enumerate(texts), (None, texts[-1]), (0, texts[-2]), (0, texts[-2])]
    contamination_df = find_contamination(
        documents(spark, rows), benchmark(spark, items + items[:20]), gram=gram
    )
    result_df = contamination_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert collect_sorted(result_df) == sort_rows(
        (doc_id, *reference_overlap(text, items, 13)) for doc_id, text in rows
    )


def test_five_percent_threshold_is_inclusive_and_extra_columns_are_preserved(spark):
    docs_df = with_colliding_columns(
        documents(spark, [(1, "x " * 19 + "secret"), (2, "x " * 20 + "secret")]),
        "n_hit",
    )
    at_threshold, below_threshold = (
        find_contamination(
            docs_df, with_colliding_columns(benchmark(spark, [(9, "Secret")]))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        at_threshold.contaminated,
        below_threshold.contaminated,
        at_threshold.hits,
        tuple(at_threshold.hit_spans[0]),
    ) == (True, False, "hits", (19, 1))


@pytest.mark.parametrize(
    ("sieve_cells", "n_joined"),
    [(2**20, 1), (1, 51)],
    ids=["roomy sieve", "full sieve"],
)
def test_prefilter_joins_only_candidates_without_changing_results(
    spark, monkeypatch, sieve_cells, n_joined
):
    original_attach = decontamination.attach
    joined_counts = []

    def attach_spy(df, *args):
        joined_counts.append(df.count())
        return original_attach(df, *args)

    monkeypatch.setattr(decontamination, "attach", attach_spy)
    monkeypatch.setattr(decontamination, "SIEVE_CELLS", sieve_cells)
    rng = random.Random(0)
    item_words = random_words(rng, 2000)
    texts = map(
        " ".join, [item_words[100:120], *(random_words(rng, 40) for _ in range(50))]
    )
    contamination_df = find_contamination(
        documents(spark, [*enumerate(texts)]),
        benchmark(spark, [(7, " ".join(item_words))]),
    )
    expected = [(0, 20, ["7"]), *((doc_id, 0, []) for doc_id in range(1, 51))]
    assert collect_sorted(
        contamination_df.select("doc_id", "n_hit", "item_ids")
    ) == sort_rows(expected)
    assert joined_counts == [n_joined]


def test_instruction_repeated_across_items_and_within_document_is_compared_once(
    spark, monkeypatch
):
    original_findings = decontamination._findings
    shared_counts = []

    def findings_spy(shared, listings):
        shared_counts.append(shared.count())
        return original_findings(shared, listings)

    monkeypatch.setattr(decontamination, "_findings", findings_spy)
    instruction = " ".join(f"step{i}" for i in range(20))
    items = [(i, f"{instruction} question{i} of the test") for i in range(5000)]
    page = " ".join(f"{instruction} question{i} leaked" for i in range(500))
    result = find_contamination(
        documents(spark, [(1, page)]), benchmark(spark, items)
    ).first()
    assert (result.n_hit, len(result.hit_spans), result.item_ids) == (
        21 * 500,
        500,
        sorted(map(str, range(5000))),
    )
    assert shared_counts == [8 + 500]


def test_resolves_item_ids_for_skewed_passages(spark, tiny_limits):
    items = [(i, f"the same question {i % 2}") for i in range(6)]
    rows = [(i, f"{i} The same question {i % 3}.") for i in range(200)]
    contamination_df = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    )
    result_df = contamination_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert collect_sorted(result_df) == sort_rows(
        (doc_id, *reference_overlap(text, items, 13)) for doc_id, text in rows
    )


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    clean_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_sorted(clean_df.select("n_words", "n_hit", "contaminated")) == [
        (2, 0, False)
    ]


def test_query_matches_sql(spark, medium_dir):
    result = queries.benchmark_contamination(spark, medium_dir).toArrow()
    assert_same_rows(
        result, run_sql(queries_sql.BENCHMARK_CONTAMINATION_SQL, medium_dir)
    )
    assert any(result["contaminated"].to_pylist())
