"""Test BPE encoding by tree concatenation against the reference tokenizer library."""

import hashlib
import json
import random
import re
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bordereau.llm import bpe, presets
from bordereau.llm.merges import Merges
from bordereau.llm.tokenizer_files import load_tokenizer, read_definition
from bordereau.llm.vocabulary import PLAIN_LETTERS, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_edge_case_rows,
)
from tests.support.compare import create_df, collect_sorted_rows
from tests.support.extracts import supplied

TOKENIZER_FILES = [presets.TOKENIZER, "byte_bpe_50k.json"]
TEXT_FRAGMENTS = st.one_of(
    st.text(max_size=6),
    st.text("aetn 's.1\n", max_size=30),
    st.sampled_from(EDGE_CASE_TEXTS[1:]),
)


@cache
def codecs(name: str):
    return Vocabulary(read_definition(name)), load_tokenizer(read_definition(name))


def assert_matches_reference_tokenizer(
    name: str, texts: list[str], leaf_bytes: int
) -> None:
    vocabulary, tokenizer = codecs(name)
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids = vocabulary.ids(
        vocabulary.merges.encode(vocabulary.prepare(pa.array(texts)), leaf_bytes)
    )
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=80)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=6).map("".join), min_size=1, max_size=4),
    st.sampled_from([1, 3, 7, 1024]),
)
def test_encoding_is_independent_of_chunk_boundaries(name, texts, leaf_bytes):
    assert_matches_reference_tokenizer(name, texts, leaf_bytes)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_pretokens_spanning_many_chunks_match_reference(name):
    long_word = re.sub(r"\W", "", generate_prose(random.Random(1), 3000))
    assert_matches_reference_tokenizer(
        name, [long_word, "b" + "a" * 9000, "-" * 9001, "中文" * 2000, "ab" * 3000], 101
    )


def test_fast_path_characters_match_reference():
    letters = re.findall(f"[{PLAIN_LETTERS}]", "".join(map(chr, range(0x500))))
    ascii_texts = [f"a{chr(code)} {chr(code)}. {chr(code)}s" for code in range(128)]
    assert_matches_reference_tokenizer(
        presets.TOKENIZER,
        [f"{letter} a{letter}{letter}.," for letter in letters] + ascii_texts,
        1024,
    )


def test_concatenating_chunks_can_change_all_preceding_tokens():
    symbols = [bytes([code]) for code in range(60)]
    merges = Merges(list(zip(symbols, symbols[1:]))[::-1])
    (tokens,) = merges.encode(pa.array([b"".join(symbols)]), leaf_bytes=59)
    assert merges.spellings.take(tokens).to_pylist() == [
        bytes([code, code + 1]) for code in range(0, 60, 2)
    ]


def test_round_trips_documents_split_across_tasks(spark, definition):
    rng = random.Random(2)
    tokenizer = load_tokenizer(definition)
    rows = with_edge_case_rows(
        [
            (0, generate_prose(rng, 900)),
            (1, generate_prose(rng, 700)),
            (0, "x" * 5000),
            (2, " " * 5000),
        ]
    )
    reference_ids = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids), ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in reference_ids
    ]
    encoded_df = bpe.encode(
        documents(spark, rows), definition, round_trip=True, split_bytes=2000
    )
    assert sorted(map(tuple, encoded_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_decoding_skips_null_and_unknown_ids(spark, definition):
    tokens_df = create_df(
        spark,
        "doc_id long, ids array<long>",
        [(1, [3306, None, 2**40, -1, 49408, 49407]), (None, None)],
    )
    assert collect_sorted_rows(bpe.decode(tokens_df, definition)) == [
        (None, ""),
        (1, "hello</w> <|endoftext|>"),
    ]


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, definition):
    assert bpe.decode(
        bpe.encode(documents(spark, []), definition), definition
    ).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            documents(spark, []),
            json.dumps(json.loads(definition) | {"pre_tokenizer": None}),
        )


def test_preset_digests_match_reference(spark, definition):
    tokenizer = load_tokenizer(definition)
    expected = []
    for doc_id, text in collect_sorted_rows(
        presets.read_table(spark, supplied("sf0.001"), "documents"), "doc_id", "text"
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert (
        collect_sorted_rows(presets.round_trip_digests(spark, supplied("sf0.001")))
        == expected
    )
