"""Test token alignment against a byte-by-byte comparison of the tokenizer libraries' full-text encodings."""

import hashlib
import random
import re
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from bordereau.llm import presets
from bordereau.llm.pretokens import TokenizerFile
from bordereau.llm.shared_cuts import leaf_groups, overlaps
from bordereau.llm.token_alignment import MAX_BROADCAST_PAIRS, align_tokens
from bordereau.llm.tokenizer_files import load_tokenizer
from tests.llm.corpus import (
    row_multiset,
    documents,
    generate_prose,
    with_edge_case_rows,
)
from tests.support.extracts import supplied

A, B = map(TokenizerFile.read, (presets.BYTE_TOKENIZER, presets.PIECE_TOKENIZER))
SPLIT_OFFSETS = st.sets(st.integers(0, 60))


def reference_alignment(rows) -> tuple[Counter, Counter]:
    """Return the expected document rows and token pair rows, with groups serialized as text."""
    tokenizer = load_tokenizer(A.content.decode())
    processor = SentencePieceProcessor(model_proto=B.content)
    tokenizer.encode_special_tokens = True

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def tokenize(text: str | None) -> list[list[tuple[int, int]]]:
        a = tokenizer.encode(f" {text}", add_special_tokens=False)
        b = processor.encode(text or "")
        piece_bytes = [
            piece_to_bytes(processor.id_to_piece(token_id)) for token_id in b
        ]
        if b"".join(piece_bytes) != f" {text}".encode():
            return [[], []]
        return [
            list(zip(a.ids, map(len, a.tokens))),
            list(zip(b, map(len, piece_bytes))),
        ]

    aligned = []
    for doc_id, text in rows:
        a, b = encodings = tokenize(text)
        byte_to_token_maps = [
            [i for i, (_, size) in enumerate(tokens) for _ in range(size)]
            for tokens in encodings
        ]
        pairs = [
            (a[a_index][0], b[b_index][0])
            for a_index, b_index in set(zip(*byte_to_token_maps))
        ]
        shared_boundaries = sorted(
            set.intersection(
                *({0, *accumulate(size for _, size in tokens)} for tokens in encodings)
            )
        )
        groups = [
            "|".join(
                ",".join(
                    str(token_id)
                    for token_id, _ in tokens[indices[start] : indices[end - 1] + 1]
                )
                for tokens, indices in zip(encodings, byte_to_token_maps)
            )
            for start, end in pairwise(shared_boundaries)
        ]
        aligned.append((doc_id, len(a), len(b), groups, pairs))
    pair_counts = Counter(pair for *_, pairs in aligned for pair in pairs)
    max_count_by_b_id = Counter()
    for (_, b_id), count in pair_counts.items():
        max_count_by_b_id[b_id] = max(max_count_by_b_id[b_id], count)
    is_most_frequent = {
        pair: count == max_count_by_b_id[pair[1]] for pair, count in pair_counts.items()
    }
    document_rows = Counter(
        (
            *row,
            len(groups),
            len(pairs),
            sum(map(is_most_frequent.get, pairs)),
            sum(map(pair_counts.get, pairs)),
            ";".join(groups),
        )
        for *row, groups, pairs in aligned
    )
    return document_rows, Counter(
        (*pair, count, is_most_frequent[pair]) for pair, count in pair_counts.items()
    )


@given(SPLIT_OFFSETS, SPLIT_OFFSETS, SPLIT_OFFSETS)
def test_finds_all_shared_boundaries_and_overlaps(a_offsets, b_offsets, shared_offsets):
    a, b = (
        np.array(sorted(offsets | shared_offsets | {0, 60}))
        for offsets in (a_offsets, b_offsets)
    )
    a_indices, b_indices = leaf_groups(
        a, b, np.searchsorted(a, [0, *sorted(shared_offsets), 60])
    )
    assert a[a_indices].tolist() == b[b_indices].tolist() == sorted({*a} & {*b})
    assert list(zip(*overlaps(a, b))) == [
        (i, j)
        for i in range(len(a) - 1)
        for j in range(len(b) - 1)
        if a[i] < b[j + 1] and b[j] < a[i + 1]
    ]


@pytest.mark.parametrize("broadcast_pairs", [MAX_BROADCAST_PAIRS, 40, 0])
def test_edge_cases_match_reference_for_any_broadcast_limit(spark, broadcast_pairs):
    rng = random.Random(1)
    texts = [generate_prose(rng, 60) for _ in range(20)] + [
        "a mark ▁ of its own",
        " ",
        "end ",
        "  <s>  </s>\r\n",
        "=" * 5000,
    ]
    rows = with_edge_case_rows(
        list(enumerate(texts + texts[:1] * 10)), long_words=20_000
    )
    aligned = align_tokens(
        documents(spark, rows), A, B, as_text=True, broadcast_pairs=broadcast_pairs
    )
    assert (
        row_multiset(aligned.documents, "*"),
        row_multiset(aligned.pairs, "*"),
    ) == reference_alignment(rows)


def test_array_groups_match_reference_with_tokenizers_swapped(spark):
    rows = [(1, "Unbelievably, 1234 tokens 😀"), (2, None), (3, "▁"), (4, "Go")]
    aligned_rows = align_tokens(documents(spark, rows), B, A).documents.collect()
    serialized_groups = {
        row.doc_id: ";".join(
            "|".join(",".join(map(str, token_ids)) for token_ids in group[::-1])
            for group in row.groups
        )
        for row in aligned_rows
    }
    assert serialized_groups == {
        row[0]: row[-1] for row in reference_alignment(rows)[0]
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_tokens_yields_empty_alignment(spark, rows):
    aligned = align_tokens(documents(spark, rows), A, B, as_text=True)
    assert row_multiset(aligned.documents, "*") == Counter(
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    )
    assert aligned.pairs.isEmpty()


def test_preset_returns_group_digests(spark):
    rows = (
        presets.read_table(spark, supplied("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    aligned, _ = reference_alignment(rows)
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in aligned
    ]
    assert row_multiset(
        presets.token_alignment_digests(spark, supplied("sf0.001")), "*"
    ) == Counter(expected)
