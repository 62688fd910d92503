"""Converts a byte-level BPE definition so that each text is a single byte string that can be split at any offset.

Normalization and pre-tokenization produce the text's words, each followed by `WORD_END`. End-of-word suffixes and
added tokens become top-priority merges, so a split inside either is repaired like any other split.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bordereau.llm.arrays import (
    binary_array,
    to_byte_buffers,
    list_array,
    lengths_to_offsets,
)
from bordereau.llm.merges import WORD_END, Merges
from bordereau.llm.tokenizer_files import load_tokenizer, splits_into_words
from bordereau.llm.words import WordBatch

# Like `WORD_END`, this byte never occurs in UTF-8. An added token is encoded as this marker, its id and `WORD_END`.
_ADDED_TOKEN_MARKER = b"\xfe"

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and other bytes to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE), 0x100)
)

# Latin and Cyrillic letters that are already normalized and that Arrow lowercases the same way as the tokenizer.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įĲ-ſЀ-џ"
_PLAIN_PUNCTUATION = '!"#$%&)*,.:;?|'
_PLAIN_WORD = f"^[{PLAIN_LETTERS}]*[{_PLAIN_PUNCTUATION}]* $"


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def check_supported(definition: str) -> None:
    """Raise `ValueError` unless `Vocabulary` exactly reproduces the library's results for this definition."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        is_normalized = token["normalized"] and config["normalizer"]
        unsupported_options += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            is_normalized,
        ]
    is_byte_level = (
        pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        == "ByteLevel"
    )
    has_supported_decoder = (config["decoder"] or {"type": "ByteLevel"})[
        "type"
    ] == "ByteLevel"
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or not has_supported_decoder
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE with plain merges, added tokens and decoding is supported"
        )


class Vocabulary:
    """Converts texts to byte strings for `merges`, merged tokens to ids, and ids back to texts."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._suffix = config["model"]["end_of_word_suffix"] or None
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added = {
            content: _ADDED_TOKEN_MARKER + str(token_id).encode() + WORD_END
            for content, token_id in added_tokens.items()
        }
        added_regex = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({added_regex or '(?!)'})")
        self._by_word = splits_into_words(config) and not any(
            re.match(_PLAIN_WORD, f"{token} ") for token in added_tokens
        )

        pairs = [
            (word[:end], word[end : end + 1])
            for word in self._added.values()
            for end in range(1, len(word))
        ]
        pairs += [
            (bytes([byte]), WORD_END)
            for byte in range(ord(_ADDED_TOKEN_MARKER))
            if self._suffix
        ]
        for pair in config["model"]["merges"]:
            pairs.append(
                tuple(
                    map(
                        self._spelling,
                        pair.split(" ") if isinstance(pair, str) else pair,
                    )
                )
            )
        self.merges = Merges(list(dict.fromkeys(pairs)))

        vocab = config["model"]["vocab"] | added_tokens
        bytes_to_id = {
            self._added.get(token) or self._spelling(token): token_id
            for token, token_id in vocab.items()
        } | {WORD_END: -1}
        self._id_of_token = np.array(
            [bytes_to_id.get(token, -1) for token in self.merges.spellings.to_pylist()],
            np.int32,
        )
        self._spaced = config["decoder"] is None
        decoded_by_id = {
            vocab[token]: (
                token.encode()
                if self._spaced or token in added_tokens
                else _token_to_bytes(token)
            )
            for token in vocab
        }
        self._shown = pa.array(
            [decoded_by_id.get(token_id) for token_id in range(max(decoded_by_id) + 2)],
            pa.large_binary(),
        )

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Return each text's normalized words as a single byte string."""
        if not self._by_word:
            return pa.array(
                map(self._prepare_one, texts.to_pylist()), pa.large_binary()
            )
        words = WordBatch.of(texts)
        dictionary, indices = words.distinct()
        data, offsets = to_byte_buffers(self._prepare_words(dictionary).take(indices))
        return binary_array(data, offsets[words.offsets])

    def ids(self, encoded: list[np.ndarray]) -> pa.ListArray:
        """Map each array of tokens to vocabulary ids. An unmerged `WORD_END` has no id and is dropped."""
        ids = self._id_of_token[np.concatenate(encoded)]
        offsets = lengths_to_offsets(list(map(len, encoded)))
        unmapped = np.flatnonzero(ids < 0)
        return list_array(
            np.delete(ids, unmapped), offsets - np.searchsorted(unmapped, offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        decoded_tokens = self._shown.take(np.minimum(flat_ids, len(self._shown) - 1))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        skipped = np.flatnonzero(
            decoded_tokens.is_null().to_numpy(zero_copy_only=False)
        )
        token_lists = list_array(
            decoded_tokens.drop_null(), offsets - np.searchsorted(skipped, offsets)
        )
        joined = pc.binary_join(
            token_lists, pa.scalar(b" " if self._spaced else b"", pa.large_binary())
        )
        if self._spaced:
            return joined.cast(pa.string())
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _spelling(self, token: str) -> bytes:
        if self._suffix and token.endswith(self._suffix):
            return _token_to_bytes(token.removesuffix(self._suffix)) + WORD_END
        return _token_to_bytes(token)

    def _prepare_one(self, text: str) -> bytes:
        words = []
        for index, part in enumerate(self._added_pattern.split(text)):
            if index % 2:
                words.append(self._added[part])
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    _token_to_bytes(word) + WORD_END
                    for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return b"".join(words)

    def _prepare_words(self, words: pa.Array) -> pa.Array:
        """Prepare words, vectorizing the common case (letters, then punctuation) and using the tokenizer for the rest."""
        needs_fallback = pc.invert(pc.match_substring_regex(words, _PLAIN_WORD))
        lowercased = pc.utf8_lower(words)
        data, offsets = to_byte_buffers(lowercased)
        n_letter_bytes = pc.binary_length(
            pc.ascii_rtrim(lowercased, f"{_PLAIN_PUNCTUATION} ")
        ).to_numpy()
        needs_split = (n_letter_bytes > 0) & (n_letter_bytes < np.diff(offsets) - 1)
        data = np.insert(
            data, (offsets[:-1] + n_letter_bytes)[needs_split], ord(WORD_END)
        )
        offsets = offsets + lengths_to_offsets(needs_split)
        data[offsets[1:] - 1] = ord(WORD_END)
        fallback_words = pa.array(
            map(self._prepare_one, words.filter(needs_fallback).to_pylist()),
            pa.large_binary(),
        )
        return pc.replace_with_mask(
            binary_array(data, offsets), needs_fallback, fallback_words
        )
