"""Tests for token counts against the Hugging Face Tokenizers and SentencePiece unigram models."""

import struct

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from shelfrank.llm import queries
from shelfrank.llm.token_counts import UnigramVocabulary, ViterbiCounter, count_tokens
from shelfrank.llm.tokenizing import resolve_tokenizer_path
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    sort_rows,
    read_parquet_rows,
    with_colliding_columns,
)

# Appending these bytes to a serialized SentencePiece model sets its trainer spec's model type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    )


def build_reference_tokenizer(vocabulary: UnigramVocabulary) -> Tokenizer:
    byte_tokens = [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256)
    ] * vocabulary.byte_fallback
    return Tokenizer(
        Unigram(
            [("<unk>", 0.0), *byte_tokens, *vocabulary.scores.items()],
            0,
            vocabulary.byte_fallback,
        )
    )


def reference_token_counts(
    vocabulary: UnigramVocabulary, rows: list[tuple]
) -> list[tuple]:
    tokenizer = build_reference_tokenizer(vocabulary)
    normalise = SentencePieceProcessor(model_proto=vocabulary.model).normalize
    return sort_rows(
        (doc_id, len(tokenizer.encode(normalise(text or "")))) for doc_id, text in rows
    )


def test_viterbi_breaks_ties_by_longest_last_piece():
    counter = ViterbiCounter(
        UnigramVocabulary({"a": -1, "b": -1, "c": -9, "d": -1, "cd": -2, "abc": -3})
    )
    assert counter.best_path("abcd") == (3, -4)


@settings(max_examples=200, deadline=None)
@given(
    st.tuples(*[st.integers(1, 12)] * 3),
    st.lists(st.sampled_from([" ab", " ba", "ab"]), max_size=80),
)
@example([10, 1, 7], [" ab"] * 50)
def test_rounding_of_tied_fractional_scores_matches_reference(tenths, parts):
    space, a, b = tenths
    vocabulary = UnigramVocabulary(
        {"▁": -space / 10, "a": -a / 10, "b": -b / 10, "ab": -(a + b) / 10}
    )
    text = "".join(parts)
    expected = build_reference_tokenizer(vocabulary).encode(text.replace(" ", "▁"))
    assert ViterbiCounter(vocabulary).count([text])[0] == len(expected)


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0, -4.0]),
        min_size=1,
    ),
    st.lists(st.text("ab é本", max_size=30), max_size=5),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_reference(scores, texts, byte_fallback):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    expected = [
        len(build_reference_tokenizer(vocabulary).encode(text.replace(" ", "▁")))
        for text in texts
    ]
    assert ViterbiCounter(vocabulary).count(texts)[0].tolist() == expected


def test_counts_match_sentencepiece(vocabulary, small_dir, tmp_path):
    # SentencePiece sums scores in float32, where this model's -1e9 score for bare spaces swamps all other scores.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        vocabulary.model.replace(struct.pack("<f", -1e9), struct.pack("<f", -32_000))
        + UNIGRAM_TRAINER_SPEC
    )
    texts = [text for (text,) in read_parquet_rows(small_dir, "benchmark", "text")]
    counts, _ = ViterbiCounter(UnigramVocabulary.from_sentencepiece(path)).count(
        [f" {text}" for text in texts]
    )
    assert counts.tolist() == [
        len(ids) for ids in SentencePieceProcessor(str(path)).encode(texts)
    ]


def test_edge_case_long_and_duplicate_rows_match_reference(spark, vocabulary):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long text, " * 30_000, "x" * 50_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    counts_df = count_tokens(
        with_colliding_columns(documents(spark, rows), "n_tokens"), vocabulary
    )
    assert collect_sorted(
        counts_df.filter("size = 'size'").select("doc_id", "n_tokens")
    ) == reference_token_counts(vocabulary, rows)


def test_handles_custom_vocabulary_and_empty_input(spark):
    vocabulary = UnigramVocabulary({"▁a": -1.5, "b": -2.0})
    assert collect_sorted(
        count_tokens(documents(spark, [(1, "ab a")]), vocabulary)
    ) == [(1, "ab a", 3, -5.0)]
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_query_matches_reference(spark, vocabulary, medium_dir):
    expected = reference_token_counts(
        vocabulary, read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted(
            queries.token_counts(spark, medium_dir).select("doc_id", "n_tokens")
        )
        == expected
    )
