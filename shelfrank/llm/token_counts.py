"""Token counting for unigram models without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary matches. For each position, the Viterbi recurrence stores only
the best score and the number of pieces on that path, so no lattice or backtracking is needed.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shelfrank.llm.rows import Columns, with_computed_columns
from shelfrank.llm.segments import SegmentCache, encode_byte_pairs

# The vocabulary's space marker, and the penalty subtracted from the lowest piece score for an unknown character.
SPACE_MARK, UNKNOWN_PENALTY = "▁", 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """The pieces of a unigram model and their scores.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte; otherwise a run of them is one token.
    ``model`` is a serialized SentencePiece model used to normalise the texts. If omitted, only a leading space is added.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    model: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "UnigramVocabulary":
        """Load the non-special pieces of a model file. BPE pieces are segmented by score, just like unigram pieces."""
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(scores, any(map(processor.is_byte, ids)), model)


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the best segmentation of each text, and their ``total_score``.

    Ties are broken as in the unigram models of SentencePiece and ``tokenizers``: among equal-scoring paths to a
    position, the one with the longest last piece is chosen. Scores are summed in double precision, as in ``tokenizers``.

    Rows are processed independently, without a shuffle, and keep their other columns; existing columns with the two
    output names are replaced. Null and empty texts have no tokens and a score of zero. A long text is processed whole
    in a single task, and empty input returns no rows.
    """
    if not vocabulary.scores:
        raise ValueError("The vocabulary has no pieces")
    return with_computed_columns(
        docs, _LazyCounter(vocabulary), "n_tokens bigint, total_score double", text
    )


class ViterbiCounter:
    """Counts the pieces in normalised texts whose space markers have been replaced with plain spaces."""

    def __init__(self, vocabulary: UnigramVocabulary):
        scores = {
            piece.replace(SPACE_MARK, " "): score
            for piece, score in vocabulary.scores.items()
        }
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        # Sums of up to this many scores have no rounding error, so segments can be scored independently of their prefix.
        max_denominator = max(
            float(score).as_integer_ratio()[1] for score in scores.values()
        )
        self._exact_length = 2**53 // (
            max_denominator
            * math.ceil(max(map(abs, [self._unknown_score, *scores.values()])))
        )
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

        # Every segmentation splits between two bytes that are never adjacent in a piece. Splitting only before known
        # ASCII characters keeps multi-byte characters and runs of unknown ones intact. Byte 0xFF never occurs in UTF-8.
        can_split = np.tile(
            [byte < 128 and chr(byte) in self._characters for byte in range(256)], 256
        )
        can_split[
            encode_byte_pairs(
                np.frombuffer(b"\xff".join(map(str.encode, scores)), np.uint8)
            )
        ] = False
        self._memo = SegmentCache(
            lambda data: can_split[encode_byte_pairs(data)], self._best_paths
        )

    def best_path(self, text: str) -> tuple[int, float]:
        """Return the piece count and score of the best segmentation."""
        # Matches are ordered by end position, then longest first. Only a strictly higher score replaces an earlier match.
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            matches = sorted(
                [*matches, *self._unknown_matches(text)], key=itemgetter(0)
            )
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_ends = set()
        for last_index, (length, score, n_tokens) in matches:
            end = last_index + 1
            start = end - length
            if (path_score := best_scores[start] + score) > best_scores[end]:
                if n_tokens is None:
                    n_tokens = start not in unknown_ends
                    unknown_ends.add(end)
                best_scores[end], counts[end] = path_score, counts[start] + n_tokens
        return counts[-1], best_scores[-1]

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Compute ``best_path`` for a batch of texts, evaluating each distinct segment only once.

        If floating-point rounding is possible, ties depend on the running score, so the text is processed whole instead.
        This only happens with double-precision scores or texts with millions of characters.
        """
        may_round = [len(text) > self._exact_length for text in texts]
        paths, bounds = self._memo.apply(
            [
                b"" if skip_cache else text.encode()
                for text, skip_cache in zip(texts, may_round)
            ]
        )
        text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
        counts, scores = (
            np.bincount(text_indices, field.to_numpy(), len(texts)).astype(float)
            for field in paths.flatten()
        )
        for row in np.flatnonzero(may_round):
            counts[row], scores[row] = self.best_path(texts[row])
        return counts.astype(np.int64), scores

    def _best_paths(self, segments: pa.Array) -> pa.Array:
        paths = np.fromiter(
            map(self.best_path, segments.to_numpy(zero_copy_only=False)),
            (float, 2),
            len(segments),
        )
        return pa.StructArray.from_arrays(list(paths.T), ["count", "score"])

    def _unknown_matches(self, text: str) -> list[tuple]:
        """Return a match for each out-of-vocabulary character. Its token count is None if adjacent unknowns are merged."""
        marked_text = text.replace(" ", SPACE_MARK)
        return [
            (
                position,
                (
                    1,
                    self._unknown_score,
                    (
                        len(marked_text[position].encode())
                        if self._byte_fallback
                        else None
                    ),
                ),
            )
            for position, character in enumerate(text)
            if character not in self._characters
        ]


@dataclass
class _LazyCounter:
    """Builds the automaton on a task's first batch and reuses it for subsequent batches."""

    vocabulary: UnigramVocabulary

    def __call__(self, texts: pa.Array) -> Columns:
        normalised = [
            self._normalise(text).replace(SPACE_MARK, " ") if text else ""
            for text in texts.to_pylist()
        ]
        return dict(zip(("n_tokens", "total_score"), self._counter.count(normalised)))

    @cached_property
    def _counter(self) -> ViterbiCounter:
        return ViterbiCounter(self.vocabulary)

    @cached_property
    def _normalise(self):
        model = self.vocabulary.model
        return (
            SentencePieceProcessor(model_proto=model).normalize
            if model
            else " {}".format
        )
