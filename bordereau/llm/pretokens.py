"""Tokenizers that encode each pre-token independently, so that repeated pre-tokens are encoded only once.

A pre-token is a span of text whose boundaries no token crosses. A batch of texts is split with a few vectorized
operations, and the underlying tokenizer library encodes the pre-tokens. If a tokenizer's pre-tokenization rule is not
supported, the fallback treats each text as a single pre-token, which is slower but equally exact.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from bordereau.llm.arrays import (
    binary_array,
    to_byte_buffers,
    code_points,
    list_array,
    concat_ranges,
)
from bordereau.llm.tokenizer_files import load_tokenizer

_SPACE, _APOSTROPHE = b" '"
# Contraction suffixes that a byte-level tokenizer keeps with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One sample per character class: letter, digit and punctuation. A character that groups with none is whitespace.
_KINDS = "a1!"
_BLANK, _UNSEEN = len(_KINDS), -1
# A byte-level vocabulary maps printable bytes to themselves, and all other bytes to characters starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == _SPACE or not chr(byte).isprintable()
]
_BYTE_LETTERS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
# The marker that SentencePiece uses for a space.
_WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Serialized `normalizer_spec { add_dummy_prefix: false }`. In protobuf, a later field value overrides an earlier one.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


@dataclass(frozen=True)
class TokenizerFile:
    """A `.model` file for the `sentencepiece` library, or a JSON file for the `tokenizers` library."""

    name: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> TokenizerFile:
        """Read the file on the submitting machine. `directory` defaults to `$TOKENIZER_DIR`."""
        with open(
            os.path.join(directory or os.environ.get("TOKENIZER_DIR", ""), name), "rb"
        ) as file:
            return cls(name, file.read())


def open_tokenizer(
    name: str, content: bytes, plain_specials: bool = False
) -> ByteLevel | SentencePieces:
    """Load the tokenizer in a `TokenizerFile`. With `plain_specials`, special tokens are encoded as ordinary text."""
    return (
        SentencePieces(content)
        if name.endswith(".model")
        else ByteLevel(content.decode(), plain_specials)
    )


def with_leading_space(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast the texts to bytes and prepend a space to each. Empty texts stay empty."""
    texts, empty, space = texts.cast(pa.large_binary()), *(
        pa.scalar(b, pa.large_binary()) for b in (b"", b" ")
    )
    return pc.if_else(
        pc.equal(texts, empty), texts, pc.binary_join_element_wise(empty, texts, space)
    )


class ByteLevel:
    """Wraps a byte-level tokenizer.

    A pre-token is a contraction, whitespace, or a run of letters, digits or punctuation with an optional leading space.
    """

    adds_space = False

    def __init__(self, definition: str, plain_specials: bool):
        config = json.loads(definition)
        self._tokenizer = load_tokenizer(definition)
        self._tokenizer.encode_special_tokens = plain_specials
        added = [
            token
            for token in config["added_tokens"]
            if not (plain_specials and token["special"])
        ]
        splitter = config["pre_tokenizer"] or {}
        self._has_known_rule = (
            not config["normalizer"]
            and [splitter.get(key) for key in ("type", "use_regex", "add_prefix_space")]
            == ["ByteLevel", True, False]
            and len(added) in (0, len(config["added_tokens"]))
            and not any(
                token[flag]
                for token in added
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
        )
        longest_first = sorted(
            (token["content"] for token in added), key=len, reverse=True
        )
        self._added_ids = {token["content"].encode(): [token["id"]] for token in added}
        self._added = (
            re.compile("|".join(map(re.escape, longest_first))) if added else None
        )
        self._kinds = np.full(0x110000, _UNSEEN, np.int8)

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens, as bytes."""
        data, text_offsets = to_byte_buffers(texts)
        if not self._has_known_rule:
            return _split_at_offsets(data, np.unique(text_offsets), text_offsets)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        is_boundary = self._cuts(
            data.tobytes().decode(), np.searchsorted(char_offsets, text_offsets)
        )
        return _split_at_offsets(
            data, char_offsets[np.flatnonzero(is_boundary)], text_offsets
        )

    def encode(self, pre_tokens: Iterable[bytes]) -> Iterator[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        for pre_token in pre_tokens:
            if self._has_known_rule:
                byte_chars, _ = codecs.charmap_decode(
                    pre_token, "strict", _BYTE_LETTERS
                )
                yield self._added_ids.get(pre_token) or [
                    token.id for token in tokenize(byte_chars)
                ]
            else:
                yield self._tokenizer.encode(
                    pre_token.decode(), add_special_tokens=False
                ).ids

    def spellings(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        byte_decoder = dict(enumerate(_UNPRINTABLE, 0x100))
        entries = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        )
        token_bytes = [
            entry.translate(byte_decoder).encode("latin-1", "replace")
            for entry in entries
        ]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            token_bytes[token_id] = token.content.encode()
        return token_bytes

    def _cuts(self, joined_text: str, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token boundaries, with one entry per character of `joined_text` and one for its end."""
        chars = code_points(joined_text)
        added_spans = self._added_spans(joined_text, text_offsets)
        is_hard_boundary = np.zeros(len(chars) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[added_spans] = True
        classes = self._kinds_of(chars)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (chars[:-1] != _SPACE)
        is_boundary[:-2] |= (
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_hard_boundary[1:-1]
        )
        apostrophes = np.flatnonzero((chars == _APOSTROPHE) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[chars[matches + offset] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        is_boundary[
            concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        return is_boundary

    def _added_spans(self, joined_text: str, text_offsets: np.ndarray) -> np.ndarray:
        ranges = (
            zip(text_offsets.tolist(), text_offsets[1:].tolist()) if self._added else ()
        )
        spans = [
            match.span()
            for start, stop in ranges
            for match in self._added.finditer(joined_text, start, stop)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds_of(self, chars: np.ndarray) -> np.ndarray:
        """Classify characters, querying the library on a cache miss as its Unicode version may differ from Python's."""
        classes = self._kinds.take(chars)
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        miss_idx = np.flatnonzero(classes == _UNSEEN)
        for code_point in np.unique(chars[miss_idx]).tolist():
            matches = (
                idx
                for idx, prefix in enumerate(_KINDS)
                if len(pre_tokenize(prefix + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _BLANK)
        classes[miss_idx] = self._kinds[chars[miss_idx]]
        return classes


class SentencePieces:
    """Wraps a SentencePiece tokenizer.

    Text is split between characters that are never adjacent in a vocabulary piece. The library adds a leading space.
    """

    adds_space = True

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        test_text = " A\tb  \N{LATIN SMALL LIGATURE FI} "
        self._has_known_rule = self._processor.normalize(
            test_text
        ) == f" {test_text}".replace(" ", _WORD_MARK)
        if self._has_known_rule:
            self._processor = SentencePieceProcessor(
                model_proto=model + _NO_DUMMY_PREFIX
            )
        # Lookup table of safe splits by (previous byte, next byte). A literal `_WORD_MARK` may act as a space.
        self._apart = np.ones((256, 256), bool)
        first_byte, _, last_byte = _WORD_MARK.encode()
        self._apart[:, 0x80:0xC0] = self._apart[:, first_byte] = self._apart[
            last_byte
        ] = False
        self._apart[
            *np.array(
                [
                    pair
                    for token_bytes in self.spellings()
                    for pair in pairwise(token_bytes)
                ]
            ).T
        ] = False
        # Without byte fallback, any run of unknown characters becomes a single token.
        self._apart &= self._has_known_rule and self._processor.is_byte(
            self._processor.piece_to_id("<0x00>")
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Prepend a space to each non-empty text and split it into pre-tokens, as bytes."""
        data, text_offsets = to_byte_buffers(with_leading_space(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._apart.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        return _split_at_offsets(data, np.flatnonzero(is_boundary), text_offsets)

    def encode(self, pre_tokens: Iterable[bytes]) -> Iterator[list[int]]:
        texts = [
            pre_token.decode() if self._has_known_rule else pre_token[1:].decode()
            for pre_token in pre_tokens
        ]
        return iter(self._processor.encode(texts, num_threads=1))

    def spellings(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._processor.is_byte(token_id)
                else piece.replace(_WORD_MARK, " ").encode()
            )
            for token_id, piece in enumerate(
                self._processor.id_to_piece(list(range(len(self._processor))))
            )
        ]


class PreTokenCache[T]:
    """Caches the results of `compute` for short pre-tokens, using about 50 MB. The cache is cleared when full."""

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable[T]],
        capacity: int = 340_000,
        max_bytes: int = 24,
    ):
        self._compute = compute
        self._capacity = capacity
        self._max_bytes = max_bytes
        self._known: dict[bytes, T] = {}

    def __len__(self) -> int:
        return len(self._known)

    def look_up(self, pre_tokens: pa.Array) -> tuple[list[T], pa.Array]:
        """Return the values of the distinct pre-tokens, and each input pre-token's index into those values."""
        encoded = pre_tokens.dictionary_encode()
        cache = self._known
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        values = list(map(cache.get, distinct))
        miss_idx = [idx for idx, value in enumerate(values) if value is None]
        misses = [distinct[idx] for idx in miss_idx]
        for idx, pre_token, value in zip(miss_idx, misses, self._compute(misses)):
            values[idx] = value
            if len(pre_token) <= self._max_bytes:
                if len(cache) >= self._capacity:
                    cache.clear()
                cache[pre_token] = value
        return values, encoded.indices


def _split_at_offsets(
    data: np.ndarray, split_offsets: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    return list_array(
        binary_array(data, split_offsets), np.searchsorted(split_offsets, text_offsets)
    )
