"""Tests for word tokenization and hashing."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm import rows
from shelfrank.llm.words import (
    PUNCTUATION_LOWERCASE_TABLE,
    WHITESPACE_TABLE,
    TokenizedTexts,
)

TEXTS = st.lists(st.none() | st.text(" \t\n\x1cabAB0.é本\0", max_size=40), max_size=6)


@given(TEXTS)
def test_words_and_byte_offsets_match_regex(texts):
    words = TokenizedTexts(pa.array(texts, pa.string()), WHITESPACE_TABLE)
    matches = [
        list(re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
        for text in texts
    ]
    word_indices = np.arange(len(words))
    assert words.counts.tolist() == [len(text_matches) for text_matches in matches]
    assert list(words.phrases(word_indices, 1)) == [
        match[0] for text_matches in matches for match in text_matches
    ]
    assert words.byte_positions(word_indices).tolist() == [
        match.start() for text_matches in matches for match in text_matches
    ]


def test_lowercasing_and_punctuation_removal_are_ascii_only():
    assert (
        TokenizedTexts(
            pa.array(["It's É_9—X"]), PUNCTUATION_LOWERCASE_TABLE
        ).data.decode()
        == "it s É 9—x "
    )


@given(TEXTS, st.integers(1, 4))
def test_rolling_hashes_match_iff_phrases_are_equal(texts, size):
    words = TokenizedTexts(pa.array(texts * 2, pa.string()), WHITESPACE_TABLE)
    starts = words.phrase_starts(size)
    phrases = list(words.phrases(starts, size))
    hashes = words.rolling_hashes(size)[starts].tolist()
    assert len(set(phrases)) == len(set(hashes)) == len(set(zip(phrases, hashes)))


def test_batch_slices_cover_all_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(rows, "SLAB_BYTES", 10)
    texts = pa.array(["x" * 4, None, "x" * 4, "x" * 50, "", "x" * 9])
    assert list(rows.text_batch_slices(texts)) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
    ]
    assert list(rows.text_batch_slices(texts[:0])) == []
