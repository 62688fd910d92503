"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bordereau.llm import presets
from bordereau.llm.simhash import close_pairs, drop_near_duplicates, near_duplicates
from tests.llm.corpus import (
    row_multiset,
    documents,
    generate_prose,
    with_edge_case_rows,
)
from tests.support.compare import create_df, explain_plan, collect_sorted_rows
from tests.support.extracts import supplied


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
        )
    )


def reference_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = {fp: {fp} for _, fp in fingerprints}
    for left, right in combinations(groups, 2):
        if hamming_distance(left, right) <= 2:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    return [
        (
            *row,
            min(
                (doc_id for doc_id, fp in rows_with_id if fp in groups[row[1]]),
                default=None,
            ),
        )
        for row in fingerprints
    ]


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 64), (1, 2), (2, 1000), (2, 4), (3, 40)]
)
def test_finds_all_close_pairs_with_skewed_buckets(spark, max_distance, max_bucket):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = (
        rng.sample(range(rng.choice([7, 64])), rng.randint(0, 4)) for _ in range(500)
    )
    fingerprints = [
        to_signed_int64(rng.choice(centres) ^ sum(1 << 63 - bit for bit in bits))
        for bits in bit_flips
    ]
    pairs_df = close_pairs(
        create_df(spark, "bits long", [(fp,) for fp in [*fingerprints, None]]),
        max_distance,
        max_bucket,
    )
    assert collect_sorted_rows(pairs_df) == [
        pair
        for pair in combinations(sorted(set(fingerprints)), 2)
        if hamming_distance(*pair) <= max_distance
    ]


def test_deduplicates_edit_chains_exact_copies_and_edge_cases(spark):
    rng = random.Random(2)
    words = generate_prose(rng, 1500).split(" ")
    texts = [generate_prose(rng, 30)] * 40
    for _ in range(40):
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    rows = with_edge_case_rows(list(zip(rng.sample(range(999), len(texts)), texts)))
    expected = reference_groups(rows)
    docs_df = documents(spark, rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 5
    assert row_multiset(near_duplicates(docs_df), "*") == Counter(expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        deduped_df.dtypes == docs_df.dtypes
        and len(
            re.findall(r"Exchange hashpartitioning\(\S*key#", explain_plan(deduped_df))
        )
        == 2
    )
    assert row_multiset(deduped_df, "doc_id", "fingerprint") == Counter(
        {(row[2], "fingerprint") for row in expected}
    )


def test_hash_collision_does_not_merge_texts_with_null_ids(spark):
    texts_df = spark.range(400_000).selectExpr(
        "concat('note ', md5(string(id))) AS text"
    )
    min_max_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("one"), F.max("text").alias("other")
    )
    _, *colliding_texts = min_max_df.where("one != other").first()
    deduped_df = drop_near_duplicates(
        documents(spark, [(None, text) for text in colliding_texts * 2])
    )
    assert [
        text for text, in collect_sorted_rows(deduped_df, "text")
    ] == colliding_texts


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_preset_returns_hex_fingerprints(spark):
    groups = reference_groups(
        collect_sorted_rows(
            presets.read_table(spark, supplied("sf0.001"), "documents"),
            "doc_id",
            "text",
        )
    )
    expected = [
        (doc_id, f"{fp % 2**64:016x}", min_doc_id) for doc_id, fp, min_doc_id in groups
    ]
    assert (
        collect_sorted_rows(presets.near_duplicate_groups(spark, supplied("sf0.001")))
        == expected
    )
