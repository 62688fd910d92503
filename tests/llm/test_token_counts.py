"""Test pre-tokens and counts against the tokenizer libraries, and that each lookup tier reduces work for the next."""

import random
from collections import Counter
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bordereau.llm import presets
from bordereau.llm.pretokens import PreTokenCache, TokenizerFile, open_tokenizer
from bordereau.llm.token_counts import (
    TokenCountTable,
    CachedTokenCounter,
    count_tokens,
    build_token_count_table,
)
from bordereau.llm.tokenizer_files import load_tokenizer
from tests.llm.corpus import (
    row_multiset,
    documents,
    reference_encoder,
    generate_prose,
    with_edge_case_rows,
)
from tests.support.compare import explain_plan
from tests.support.extracts import supplied

BYTES, PIECES, WORDS = map(
    TokenizerFile.read,
    (presets.BYTE_TOKENIZER, presets.PIECE_TOKENIZER, presets.TOKENIZER),
)
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ▁'.<",
    *"  ' s t re v e ll d S é 中 😀 7 ½ <|endoftext|> <s>".split(" "),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join),
    max_size=5,
)


@pytest.mark.parametrize("plain_specials", [False, True])
@pytest.mark.parametrize("file", [BYTES, PIECES, WORDS], ids=lambda file: file.name)
def test_pre_token_encoding_matches_full_text_encoding(file, plain_specials):
    tokenizer = open_tokenizer(*astuple(file), plain_specials)
    reference_encode = reference_encoder(file, plain_specials)

    @settings(deadline=None, max_examples=150)
    @given(TEXTS)
    def assert_encodings_match(texts):
        pre_tokenized = tokenizer.split(pa.array(texts, pa.string())).to_pylist()
        assert [
            sum(tokenizer.encode(pre_tokens), []) for pre_tokens in pre_tokenized
        ] == list(map(reference_encode, texts))

    assert_encodings_match()


def test_byte_level_pre_tokens_match_library():
    rng = random.Random(1)
    pre_tokenizer = load_tokenizer(BYTES.content.decode()).pre_tokenizer
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    expected = [
        [
            text[slice(*span)].encode()
            for _, span in pre_tokenizer.pre_tokenize_str(text)
        ]
        for text in texts
    ]
    assert (
        open_tokenizer(*astuple(BYTES), plain_specials=True)
        .split(pa.array(texts))
        .to_pylist()
        == expected
    )


@given(
    st.lists(st.binary(min_size=1, max_size=15), unique=True),
    st.lists(st.binary(min_size=1, max_size=20)),
)
def test_table_lookup_returns_correct_count_or_miss(table_keys, other_keys):
    counts_by_key = {key: 1 + i % 15 for i, key in enumerate(table_keys)}
    table = TokenCountTable.of(
        pa.array(table_keys, pa.binary()),
        np.array(list(counts_by_key.values()), np.int8),
    )
    lookup_keys = [*table_keys, *other_keys, *(key + b"\x00" for key in table_keys)]
    actual = table.look_up(pa.array(lookup_keys, pa.binary())).tolist()
    assert all(
        count in (0, counts_by_key.get(key)) for key, count in zip(lookup_keys, actual)
    )
    assert not table_keys or actual[0] == 1


def test_cache_is_bounded_and_avoids_recomputation():
    computed = []
    cache = PreTokenCache(
        lambda keys: computed.extend(keys) or map(len, keys), capacity=3, max_bytes=4
    )
    for _ in range(2):
        values, indices = cache.look_up(pa.array([b"ab", b"longer", b"ab", b"c"]))
        assert [values[i] for i in indices.to_pylist()] == [2, 6, 2, 1]
    assert computed == [b"ab", b"longer", b"c", b"longer"]
    cache.look_up(pa.array([bytes([byte]) for byte in range(50)]))
    assert len(cache) <= 3


@pytest.mark.parametrize("file", [BYTES, PIECES], ids=lambda file: file.name)
def test_edge_case_counts_match_library_with_and_without_lookup_table(spark, file):
    rng = random.Random(2)
    reference_encode = reference_encoder(file)
    rows = with_edge_case_rows(
        [
            *enumerate(generate_prose(rng, 80) for _ in range(20)),
            (20, "ab" * 40_000),
            (21, " " * 3000),
        ]
    )
    reference_counts = (
        (doc_id, len((text or "").encode()), len(reference_encode(text or "")))
        for doc_id, text in rows
    )
    expected = Counter((*row, row[2] > 200) for row in reference_counts)
    docs_df = documents(spark, rows)
    for table in (
        None,
        build_token_count_table(docs_df, file, entries=3, sample_docs=2),
    ):
        assert row_multiset(count_tokens(docs_df, file, 200, table), "*") == expected
    assert count_tokens(documents(spark, []), file).isEmpty()


def test_preset_avoids_shuffle_and_most_pre_tokens_hit_lookup_table(spark):
    docs_df = presets.read_table(spark, supplied("sf0.01"), "documents")
    reference_encode = reference_encoder(BYTES)
    texts_by_id = dict(docs_df.select("doc_id", "text").collect())
    lengths_df = presets.document_lengths(spark, supplied("sf0.01"))
    reference_counts = (
        (doc_id, len(text.encode()), len(reference_encode(text)))
        for doc_id, text in texts_by_id.items()
    )
    assert row_multiset(lengths_df, "*") == Counter(
        (*row, row[2] > 1024) for row in reference_counts
    )
    assert "Exchange" not in explain_plan(lengths_df)

    table = build_token_count_table(docs_df, BYTES, entries=5000, sample_docs=200)
    batch = pa.array(list(texts_by_id.values()))
    pre_tokens = open_tokenizer(*astuple(BYTES)).split(batch).values
    misses = pre_tokens.filter(table.look_up(pre_tokens) == 0).to_pylist()
    counter = CachedTokenCounter(*astuple(BYTES), *astuple(table))
    counter.count(batch)
    assert len(misses) < 0.4 * len(pre_tokens) and len(counter.cache) <= len(
        set(misses)
    )
