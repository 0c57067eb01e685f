"""Encode text to token ids using a ``tokenizers`` file, encoding each distinct word only once per task.

For a plain byte-level BPE, ordinary words are encoded with ``tiktoken``, which is several times faster.
"""

import json
import os
import string
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from shelfrank.llm.segments import SegmentCache, encode_byte_pairs
from shelfrank.llm.words import to_binary_array, get_bytes_and_offsets

# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Ordinary words are short and use only long-established Unicode characters, which both libraries classify the
# same way. The separator is outside that range, so it never occurs in an ordinary word.
_ORDINARY_WORD = r"^[\x00-\x{7FF}]{1,100}\z"
_SEPARATOR = "\uffff"

# The final UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_LAST_BYTES = bytes([*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def read_tokenizer_definition(path: str | Path) -> dict:
    """Read a tokenizer file and return the ``Encoder`` arguments as plain values that can be broadcast."""
    text = Path(path).read_text(encoding="utf-8")
    definition = json.loads(text)
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return {
        "text": text,
        "added_tokens": added_tokens,
        "ranks": _build_merge_ranks(definition) if _is_plain_bpe(definition) else None,
    }


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Without ``ranks``, token boundaries are unknown, so texts are passed to the tokenizer unsplit.
    """

    def __init__(
        self, text: str, added_tokens: list[str], ranks: dict[bytes, int] | None
    ):
        self._text = text
        self._added_tokens = added_tokens
        if ranks is None:
            self._memo = SegmentCache(lambda data: False, self._by_tokenizer)
        else:
            special_tokens = {_SEPARATOR: max(ranks.values()) + 1}
            self._merger = tiktoken.Encoding(
                "",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=special_tokens,
            )
            self._memo = SegmentCache(_find_word_ends, self._by_merging)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text's ids."""
        encoded_segments, text_offsets = self._memo.apply(texts)
        data, byte_offsets = get_bytes_and_offsets(encoded_segments)
        return data.view("<u4"), byte_offsets[text_offsets[1:]] // 4

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._text)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _by_tokenizer(self, segments: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(segment, add_special_tokens=False)
            for segment in segments.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _by_merging(self, words: pa.Array) -> pa.Array:
        needs_fallback = pc.invert(pc.match_substring_regex(words, _ORDINARY_WORD))
        for token in self._added_tokens:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(words, token))
        joined, _ = get_bytes_and_offsets(
            pc.binary_join_element_wise(
                pc.if_else(needs_fallback, "", words), "", _SEPARATOR
            )
        )
        ids = self._merger.encode_to_numpy(
            joined.tobytes().decode(), allowed_special="all"
        )
        sep_indices = np.flatnonzero(ids == self._merger.max_token_value)
        encoded = to_binary_array(
            np.delete(ids, sep_indices).astype("<u4"),
            np.append(0, sep_indices - np.arange(len(sep_indices))),
        )
        return pc.replace_with_mask(
            encoded, needs_fallback, self._by_tokenizer(words.filter(needs_fallback))
        )


def _build_word_end_table() -> np.ndarray:
    """Build a lookup table of byte pairs that ``SPLIT_PATTERN`` always splits, without affecting other matches."""
    table = np.zeros((256, 256), bool)
    non_space_bytes = [
        byte for byte in range(0x21, 256) if byte not in _MULTIBYTE_SPACE_LAST_BYTES
    ]
    table[np.ix_(non_space_bytes, list(b" \n"))] = True
    table[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
    return table.ravel()


_WORD_END_TABLE = _build_word_end_table()


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    # Every character with lead byte 0xC3 is a letter, except the multiplication and division signs.
    accent_indices = np.flatnonzero(data == 0xC3) + 1
    normalized = data.copy()
    normalized[accent_indices[~np.isin(data[accent_indices], (0x97, 0xB7))]] = ord("a")
    return _WORD_END_TABLE[encode_byte_pairs(normalized)]


def _is_plain_bpe(definition: dict) -> bool:
    """Return whether texts can safely be split with ``_find_word_ends`` and token ids follow merge order."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    if (
        definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or model.get("type") != "BPE"
    ):
        return False
    unsupported_features = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in definition["added_tokens"]:
        has_word_boundary = _find_word_ends(
            np.frombuffer(token["content"].encode(), np.uint8)
        ).any()
        unsupported_features += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            has_word_boundary,
        ]
    if (
        any(unsupported_features)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    ids = [model["vocab"][token] for token in _merged_tokens(model)]
    return ids == sorted(set(ids)) and all(
        chr(code_point) in model["vocab"] for code_point in _unicode_to_byte_map()
    )


def _merged_tokens(model: dict) -> list[str]:
    return ["".join(merge).replace(" ", "") for merge in model["merges"]]


def _unicode_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes use Latin-1; the rest use code points from 256 up."""
    non_printable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {byte: byte for byte in range(256) if byte not in non_printable} | dict(
        enumerate(non_printable, 256)
    )


def _build_merge_ranks(definition: dict) -> dict[bytes, int]:
    model = definition["model"]
    unicode_to_byte = _unicode_to_byte_map()
    tokens = [*map(chr, unicode_to_byte), *_merged_tokens(model)]
    return {
        token.translate(unicode_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
