"""Cheap text signals and the heuristic labelling functions that vote on them."""

import re
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from shelfrank.llm.rows import Columns, with_computed_columns
from shelfrank.llm.words import WHITESPACE_TABLE, TokenizedTexts, run_starts

STOP_WORD_LANGUAGES = ("english", "french", "german", "spanish")

# Seed words for the abuse rules. The scorer learns further words from the documents that these rules flag.
INSULT_WORDS = (
    "bastard",
    "clown",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "scum",
)
CONTEMPT_WORDS = (
    "brainless",
    "disgusting",
    "filthy",
    "pathetic",
    "stupid",
    "trash",
    "vile",
    "worthless",
)
THREAT_WORDS = ("choke", "kill", "lynch", "punch", "slap", "stab", "strangle")
PROFANITY_WORDS = ("asshole", "bitch", "crap", "damn", "fuck", "fucking", "shit")
SECOND_PERSON_WORDS = ("you", "you're", "your", "yourself")
WORD_LISTS = {
    "name_calling": INSULT_WORDS,
    "contempt": CONTEMPT_WORDS,
    "threats": THREAT_WORDS,
    "swearing": PROFANITY_WORDS,
    "address": SECOND_PERSON_WORDS,
}

# Word categories, each defined by a regex that is searched for within the word.
WORD_PATTERNS = {
    "plain": r"^\p{P}?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*\p{P}?$",
    "closing": r"[\p{Ll}\p{Lo}][.?!。][\"'”’)]?$",
    "symbolic": r"[#$%&*+<=>@\\^_{|}~]",
    "stuttered": r"[\p{P}\p{S}]{2}",
    "shouted": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "letterless": r"^\P{L}*$",
}


def with_signals(
    docs: DataFrame, text: str = "text", languages: Iterable[str] = STOP_WORD_LANGUAGES
) -> DataFrame:
    """Add ``n_words`` and the fraction of words in each category.

    The categories are those of ``WORD_PATTERNS`` and ``WORD_LISTS``, plus ``stop`` (lowercase stop words), ``english``
    (stop words unique to English), ``echoed`` (equal to the previous word) and ``recycled`` (starting a trigram that
    occurs earlier in the text).
    """
    stop_words = {
        language: set(StopWordsRemover.loadDefaultStopWords(language))
        for language in languages
    }
    non_english = set().union(
        *(words for language, words in stop_words.items() if language != "english")
    )
    english = stop_words.get("english", set())
    word_sets = {
        "stop": sorted(english | non_english),
        "english": sorted(english - non_english),
    }
    patterns = WORD_PATTERNS | {
        category: _build_word_pattern(words) for category, words in WORD_LISTS.items()
    }
    fractions_ddl = ", ".join(
        f"{category} double"
        for category in (*patterns, *word_sets, "echoed", "recycled")
    )
    return with_computed_columns(
        docs,
        partial(_compute_signals, patterns, word_sets),
        f"n_words bigint, {fractions_ddl}",
        text,
    )


def vote(yes: Column | bool = False, no: Column | bool = False) -> Column:
    """Build a labeller that returns 1 if ``yes`` is true, else -1 if ``no`` is true, else 0. Null is treated as false."""
    return when(lit(yes), 1).when(lit(no), -1).otherwise(0)


def junk_labellers() -> dict[str, Column]:
    """Return overlapping rules that label a text as junk or prose. Rules that need a long text abstain on short ones."""
    fraction = col
    is_long = col("n_words") >= 30
    has_low_repetition = fraction("recycled") < 0.3
    has_sentences = (fraction("closing") > 0.03) & (fraction("plain") > 0.7)
    return {
        "stop_words": vote(
            yes=is_long & (fraction("stop") < 0.05),
            no=fraction("stop").between(0.15, 0.7) & has_low_repetition,
        ),
        "plain_words": vote(
            yes=fraction("plain") < 0.6,
            no=(fraction("plain") > 0.85) & (fraction("echoed") < 0.3),
        ),
        "sentences": vote(
            yes=is_long & (fraction("closing") < 0.005),
            no=has_sentences & has_low_repetition,
        ),
        "symbols": vote(yes=fraction("symbolic") > 0.3),
        "punctuation_runs": vote(yes=fraction("stuttered") > 0.3),
        "capitals": vote(yes=fraction("shouted") > 0.5),
        "few_letters": vote(yes=fraction("letterless") > 0.3),
        "echoes": vote(yes=fraction("echoed") > 0.4),
        "repetition": vote(yes=fraction("recycled") > 0.6),
    }


def abuse_labellers() -> dict[str, Column]:
    """Return overlapping rules that label a text as abusive or not. Each uses its own signals, so they can conflict.

    The rules only cover English, so they vote negative only on English texts long enough for the signals to appear.
    """
    fraction = col
    insult_fraction = fraction("name_calling") + fraction("contempt")
    has_multiple_insults = insult_fraction * col("n_words") > 1.5
    can_vote_negative = (fraction("english") > 0.08) & (col("n_words") >= 60)

    def vote_on_word_list(category: str) -> Column:
        return vote(
            yes=has_multiple_insults & (fraction(category) > 0.005),
            no=can_vote_negative & (fraction(category) == 0),
        )

    return {
        "name_calling": vote_on_word_list("name_calling"),
        "contempt": vote_on_word_list("contempt"),
        "dense_insults": vote(
            yes=has_multiple_insults & (insult_fraction > 0.01),
            no=can_vote_negative & (insult_fraction < 0.002),
        ),
        "swearing": vote(yes=fraction("swearing") > 0.01),
        "threats": vote(
            yes=(fraction("threats") > 0.005) & (fraction("address") > 0.02)
        ),
        "shouting_at_someone": vote(
            yes=(fraction("shouted") > 0.1) & (fraction("address") > 0.05)
        ),
    }


def _build_word_pattern(words: Iterable[str]) -> str:
    return rf"(?i)^\P{{L}}*(?:{'|'.join(map(re.escape, words))})s?\P{{L}}*$"


def _compute_signals(
    patterns: dict[str, str], word_sets: dict[str, list[str]], texts: pa.Array
) -> Columns:
    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    vocabulary, token_ids = words.dictionary
    masks = {
        category: pc.match_substring_regex(vocabulary, pattern)
        for category, pattern in patterns.items()
    }
    masks |= {
        category: pc.is_in(vocabulary, pa.array(word_set, pa.string()))
        for category, word_set in word_sets.items()
    }
    doc_indices = {
        category: words.owner[mask.to_numpy(zero_copy_only=False)[token_ids]]
        for category, mask in masks.items()
    }
    doc_indices["echoed"] = words.owner[words.echoes()]
    doc_indices["recycled"] = _repeated_phrase_doc_indices(words)
    counts = {
        category: np.bincount(indices, minlength=len(texts))
        for category, indices in doc_indices.items()
    }
    return {"n_words": words.counts} | {
        category: n / np.maximum(words.counts, 1) for category, n in counts.items()
    }


def _repeated_phrase_doc_indices(words: TokenizedTexts) -> np.ndarray:
    starts = words.phrase_starts(3)
    hash_bits = 64 - len(words.counts).bit_length()
    keys = np.sort(
        words.owner[starts].view(np.uint64) << hash_bits
        | words.rolling_hashes(3)[starts] >> 64 - hash_bits
    )
    return (np.delete(keys, run_starts(keys)) >> hash_bits).view(np.int64)
