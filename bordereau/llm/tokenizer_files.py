"""Loads tokenizer definitions in the `tokenizers` JSON format and encodes batches of texts with that library."""

import json
import os
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bordereau.llm.arrays import to_byte_buffers, take_and_concat, list_array
from bordereau.llm.words import WordBatch

# Pipeline of a tokenizer that lowercases, removes whitespace, and separates letters, digits and other characters.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Together, these limits keep each worker's cache under roughly 100 MB.
_CACHED_WORDS, _CACHED_WORD_CHARS = 600_000, 24


def read_definition(name: str, folder: str | None = None) -> str:
    """Read a tokenizer JSON file on the submitting machine. `folder` defaults to `$TOKENIZER_DIR`."""
    with open(
        os.path.join(folder or os.environ.get("TOKENIZER_DIR", ""), name),
        encoding="utf-8",
    ) as file:
        return file.read()


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splits_into_words(config: dict) -> bool:
    """Return whether tokenizing word by word is known to give the same result as tokenizing the whole text."""
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


class LibraryEncoder:
    """Batch encoder that matches the library's `encode(text, add_special_tokens=False)` and caches common words."""

    def __init__(self, definition: str):
        self._by_word = splits_into_words(json.loads(definition))
        self._tokenizer = load_tokenizer(definition)
        self._cache: dict[str, bytes] = {}
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return _to_id_lists(self._encode(texts.to_pylist()))
        words = WordBatch.of(texts)
        dictionary, indices = words.distinct()
        unique_words = dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._cache.get, unique_words))
        misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            misses, self._encode([unique_words[index][:-1] for index in misses])
        ):
            encoded[index] = ids
            if (
                len(self._cache) < _CACHED_WORDS
                and len(unique_words[index]) <= _CACHED_WORD_CHARS
            ):
                self._cache[unique_words[index]] = ids
        return take_and_concat(_to_id_lists(encoded), indices, words.offsets)

    def _encode(self, texts: list[str], batch_size: int = 256) -> list[bytes]:
        return [
            array("i", encoding.ids).tobytes()
            for start in range(0, len(texts), batch_size)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + batch_size], add_special_tokens=False
            )
        ]


def _to_id_lists(encoded: list[bytes]) -> pa.ListArray:
    data, offsets = to_byte_buffers(pa.array(encoded, pa.large_binary()))
    return list_array(data.view(np.int32), offsets // 4)
