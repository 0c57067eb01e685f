"""Tests for importance resampling and k-th key selection against pure Python. The small tables are synthetic."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm import queries, selection
from shelfrank.llm.phrase_checksums import phrase_checksums
from shelfrank.llm.resampling import ImportanceModel, resample
from shelfrank.llm.words import WHITESPACE_TABLE, TokenizedTexts
from shelfrank.sources.literals import create_literal_df
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    sort_rows,
    random_words,
    read_parquet_rows,
    with_colliding_columns,
)


def reference_resample(rows, targets, percent=25):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_features(text):
        return [
            zlib.crc32(feature) % 10_000
            for feature in (*tokenize(text), *map(b" ".join, pairwise(tokenize(text))))
        ]

    source_counts, target_counts = (
        Counter(b for text in texts for b in hash_features(text))
        for texts in ([text for _, text in rows], targets)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    eligible, ineligible = [], []
    for doc_id, text in rows:
        buckets = hash_features(text)
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        id_hash = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = (
            None
            if doc_id is None
            else weight
            + math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        )
        (
            eligible if score is not None and len(tokenize(text)) >= 20 else ineligible
        ).append((doc_id, len(buckets), weight, score))
    eligible.sort(key=lambda row: (-row[3], row[0]))
    n_sampled = percent * len(eligible) // 100
    sampled = [(*row, rank) for rank, row in enumerate(eligible[:n_sampled], 1)]
    return sort_rows(
        sampled + [(*row, None) for row in eligible[n_sampled:] + ineligible]
    )


@given(
    st.lists(
        st.lists(st.text("abé\N{BOOKS}\0", min_size=1, max_size=80), max_size=6),
        max_size=4,
    )
)
def test_phrase_checksums_match_crc32_of_joined_words(texts):
    words = TokenizedTexts(
        pa.array([" ".join(text) for text in texts], pa.string()), WHITESPACE_TABLE
    )
    for size, (_, checksums) in enumerate(phrase_checksums(words, 3), 1):
        phrases = [
            " ".join(text[i : i + size])
            for text in texts
            for i in range(len(text) - size + 1)
        ]
        assert checksums.tolist() == [zlib.crc32(phrase.encode()) for phrase in phrases]


@pytest.mark.parametrize("place", [1, 137, 400])
def test_selection_finds_kth_key_and_prunes_a_quarter_per_round(
    spark, monkeypatch, place
):
    monkeypatch.setattr(selection, "PART_KEYS", 100)
    rng = random.Random(place)
    keys = sorted(
        (rng.randrange(-3, 4), rng.choice([-(2**63), 2**63 - 1, *range(60)]))
        for _ in range(400)
    )
    rounds = selection.run_selection_rounds(
        create_literal_df(spark, keys, "a bigint, b bigint"), place
    )
    assert rounds[-1].pivot == keys[place - 1]
    assert all(
        later.n_remaining <= 0.75 * earlier.n_remaining
        for earlier, later in pairwise(rounds)
    )


def test_select_kth_key_rejects_out_of_range_rank(spark):
    with pytest.raises(IndexError):
        selection.select_kth_key(spark.range(0).select("id", "id"), 1)


@pytest.mark.parametrize(
    ("percent", "targets"), [(25, ["w1 w2, W3!", None, "w4 " * 50]), (60, [])]
)
def test_edge_case_long_and_duplicate_rows_match_reference(spark, percent, targets):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, n, 30)) for n in [19, 20, 21] * 10 + [400_000]),
    ]
    rows = [*enumerate(texts, -5), (None, texts[-2]), *[(2**62, texts[-2])] * 40]
    docs = with_colliding_columns(
        documents(spark, rows), "rank", "weight", "score", "entered"
    )
    model = ImportanceModel.fit(docs, documents(spark, enumerate(targets)))
    assert collect_sorted(resample(docs, model, percent)) == reference_resample(
        rows, targets, percent
    )


def test_breaks_score_ties_by_smallest_id(spark):
    rows = [(doc_id, "word " * 20) for doc_id in range(1500)]
    docs = documents(spark, rows)
    expected = reference_resample(rows, ["word"])
    assert len({score for *_, score, rank in expected if rank}) < 375
    assert (
        collect_sorted(
            resample(docs, ImportanceModel.fit(docs, documents(spark, [(1, "word")])))
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, "word " * 30), (2, None)]])
def test_samples_nothing_from_too_few_documents(spark, rows):
    docs = documents(spark, rows)
    assert collect_sorted(
        resample(docs, ImportanceModel.fit(docs, docs))
    ) == reference_resample(rows, [t for _, t in rows])


def test_query_matches_reference(spark, medium_dir):
    targets = [text for (text,) in read_parquet_rows(medium_dir, "benchmark", "text")]
    expected = reference_resample(
        read_parquet_rows(medium_dir, "documents", "doc_id", "text"), targets
    )
    assert collect_sorted(queries.importance_resampling(spark, medium_dir)) == expected
