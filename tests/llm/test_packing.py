"""Tests for tokenization and sequence packing against the reference tokenizer and a brute-force subset search."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm import queries
from shelfrank.llm.bin_slack import solve_subset_sum, plan_windows
from shelfrank.llm.packing import assemble_sequences, pack_documents
from shelfrank.llm.tokenizing import (
    Encoder,
    read_tokenizer_definition,
    resolve_tokenizer_path,
)
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    read_parquet_rows,
    with_colliding_columns,
)

HISTOGRAMS = st.dictionaries(st.integers(1, 20), st.integers(0, 4), max_size=5)
FRAGMENTS = [
    *" \n\t\r.,!'aZ9éßà×÷—本\x85\xa0  　",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "\N{BOOKS}",
]


@cache
def tokenizers_for(name: str = queries.PACKING_TOKENIZER) -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name))), Encoder(
        **read_tokenizer_definition(resolve_tokenizer_path(name))
    )


def encode_text(text: str | None) -> list[int]:
    return [*tokenizers_for()[0].encode(text or "", add_special_tokens=False).ids, 0]


def sequence_lengths(chunks: list) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id] and chunk.length > 0
        token_counts[chunk.sequence_id] += chunk.length
    assert sorted(token_counts) == list(range(len(token_counts)))
    return [token_counts[sequence_id] for sequence_id in sorted(token_counts)]


@given(HISTOGRAMS, st.integers(0, 40))
def test_subset_sum_is_optimal(counts, capacity):
    solution = solve_subset_sum(counts, capacity)
    subset_sums = (
        int(np.dot(list(counts), multiplicities))
        for multiplicities in product(*(range(n + 1) for n in counts.values()))
    )
    assert sum(length * n for length, n in solution.items()) == max(
        total for total in subset_sums if total <= capacity
    )
    assert all(n <= counts[length] for length, n in solution.items())


@given(HISTOGRAMS, st.sampled_from([0, 2, 20]))
def test_plan_places_each_chunk_exactly_once(counts, max_slack):
    plan = plan_windows(counts, 20, max_slack)
    placements = [
        (s.length, s.first_piece + i, s.first_position + i * s.stride)
        for s in plan
        for i in range(s.n_pieces)
    ]
    token_positions = [
        position + i for length, _, position in placements for i in range(length)
    ]
    tokens_per_window = Counter(position // 20 for position in token_positions)
    chunks = [(length, i) for length in sorted(counts) for i in range(counts[length])]
    assert sorted(placement[:2] for placement in placements) == chunks
    assert len(set(token_positions)) == len(token_positions)
    assert all(
        tokens_per_window[window] >= 20 - max_slack
        for window in range(len(tokens_per_window) - 1)
    )
    assert max_slack < 20 or all(
        position % 20 + length <= 20 for length, _, position in placements
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_windows(
                {length: 10**12 // length for length in range(1, 1025)}, 1024, 8
            )
        )
        < 100_000
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    tokenizer, encoder = tokenizers_for(name)
    ids, end_offsets = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, end_offsets)[:-1]
    ] == expected


def test_bpe_merges_match_tokenizer_for_all_tokens_and_low_code_points():
    tokenizer, encoder = tokenizers_for()
    assert read_tokenizer_definition(resolve_tokenizer_path(queries.PACKING_TOKENIZER))[
        "ranks"
    ]
    texts = [
        f"{tokenizer.decode([i])}{tokenizer.decode([i // 7])}"
        for i in range(tokenizer.get_vocab_size())
    ]
    texts += [f"a{c}1{c} {c}{c}\n{c}'s .{c}  " for c in map(chr, range(0x900))]
    expected = [
        i
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        for i in encoding.ids
    ]
    assert encoder.encode([text.encode() for text in texts])[0].tolist() == expected


@pytest.mark.parametrize("max_slack", [1, 16])
def test_documents_round_trip_through_packed_sequences(spark, max_slack):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " a" * 15, " long" * 20_000, *[" ten" * 9] * 40]),
        (None, "no id"),
    ]
    docs_df = with_colliding_columns(
        documents(spark, [*rows, rows[3]]), "start", "length"
    )
    packed_df = pack_documents(
        docs_df,
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        capacity=16,
        max_slack=max_slack,
    )
    chunks = packed_df.collect()
    sequences = (
        assemble_sequences(packed_df, 16, pad_id=7).orderBy("sequence_id").collect()
    )
    token_matrix = np.array([np.frombuffer(row.ids, "<u4") for row in sequences])
    reconstructed = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        reconstructed[chunk.doc_id] += token_matrix[
            chunk.sequence_id, chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert reconstructed == {
        doc_id: encode_text(text) * (1 + (doc_id == 3)) for doc_id, text in rows
    }
    lengths = sequence_lengths(chunks)
    assert (
        lengths == [row.n_tokens for row in sequences]
        and min(lengths[:-1]) >= 16 - max_slack
    )
    assert all((ids[n:] == 7).all() for ids, n in zip(token_matrix, lengths))
    assert all(chunk.start % 16 == 0 for chunk in chunks) == (max_slack == 16)


def test_empty_input_returns_no_rows(spark):
    assert queries.build_packed_pieces(documents(spark, [])).collect() == []


def test_query_packs_each_token_once_with_low_padding(spark, medium_dir):
    expected = {
        doc_id: encode_text(text)
        for doc_id, text in read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    }
    chunks = queries.sequence_packing(spark, medium_dir).collect()
    packed_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = np.array(expected[chunk.doc_id], "<u4")
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    lengths = sequence_lengths(chunks)
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(lengths) == 1024 and np.mean(lengths) > 0.995 * 1024
