"""Test the compression classifier's held-out accuracy and edge-case handling."""

import math
import random
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import expr

from bordereau.llm import presets
from bordereau.llm.compression_classifier import (
    classify,
    train_classifier,
    train_dictionary,
)
from bordereau.llm.documents import LabelledSample, labelled_sample
from tests.llm.corpus import documents, generate_prose, with_edge_case_rows
from tests.support.compare import create_df, collect_sorted_rows
from tests.support.extracts import supplied


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    docs, labels = (
        presets.read_table(spark, supplied("sf0.01"), name)
        for name in ("documents", "labels")
    )
    scores = collect_sorted_rows(presets.compression_scores(spark, supplied("sf0.01")))
    quality_by_id = dict(collect_sorted_rows(labels, "doc_id", "quality"))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _, _ in scores
    )
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in scores)
    held_out = [
        (quality_by_id[row[0]], *row[2:])
        for row in scores
        if row[1] and row[0] in quality_by_id
    ]
    actual, score, predicted = np.array(held_out).T
    assert (
        np.mean(actual == predicted) >= 0.95 and np.mean((actual - score) ** 2) < 0.04
    )
    assert np.mean(score[actual == 1, None] > score[actual == 0]) >= 0.97

    flipped_labels = labels.withColumn(
        "quality", expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs.drop("lang", "source").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        collect_sorted_rows(presets.compression_scores(spark, str(tmp_path))) == scores
    )


def test_scores_edge_case_rows_without_truncating_text(spark):
    rng = random.Random(1)

    def generate_spam(num_words: int) -> str:
        return generate_prose(rng, num_words).upper().replace(" ", "!!! ")

    bad_texts = [generate_spam(80) for _ in range(30)]
    good_texts = [generate_prose(rng, 80) for _ in range(30)]
    model = train_classifier(LabelledSample(bad_texts, good_texts, 30, 30))
    rows = with_edge_case_rows(
        [
            (0, generate_prose(rng, 90)),
            (1, generate_spam(90)),
            (2, generate_prose(rng, 500) + generate_spam(20_000)),
        ]
    )
    scored_rows = collect_sorted_rows(classify(documents(spark, rows), model))
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score, _ in scored_rows
    )
    results_by_id = {
        doc_id: (score, predicted) for doc_id, score, predicted in scored_rows
    }
    assert [results_by_id[doc_id][1] for doc_id in (0, 1, 2, 9100)] == [
        1,
        0,
        0,
        1,
    ] and results_by_id[9000] == results_by_id[9001]
    assert classify(documents(spark, []), model).isEmpty()


def test_scores_match_reference_implementation(spark):
    rng = random.Random(2)
    bad_texts = [generate_prose(rng, 80).upper() for _ in range(30)]
    good_texts = [generate_prose(rng, 80) for _ in range(30)]
    model = train_classifier(LabelledSample(bad_texts, good_texts, 30, 90))
    rows = with_edge_case_rows([(0, bad_texts[0]), (1, good_texts[0])], 3000)
    dictionaries = map(zstandard.ZstdCompressionDict, (model.bad, model.good))
    compressors = [
        zstandard.ZstdCompressor(3, dictionary, write_dict_id=False)
        for dictionary in dictionaries
    ]

    def compute_score(text: bytes) -> float:
        blocks = [text[start : start + 256] for start in range(0, len(text), 256)]
        bad_size, good_size = (
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in compressors
        )
        savings = 100 * (bad_size - good_size)
        size = len(text) + 64
        return 1 / (
            1
            + math.exp(
                -model.weights
                @ [1, savings / size, savings / (bad_size + good_size + 64), 256 / size]
            )
        )

    scored_rows = collect_sorted_rows(
        classify(
            documents(spark, [(doc_id, text) for doc_id, (_, text) in enumerate(rows)]),
            model,
        )
    )
    assert [row[1] for row in scored_rows] == pytest.approx(
        [compute_score((text or "").encode()) for _, text in rows]
    )


def test_failed_dictionary_training_logs_and_falls_back_to_raw_texts(
    monkeypatch, caplog
):
    def raise_zstd_error(*_, **__):
        raise zstandard.ZstdError("too few samples")

    monkeypatch.setattr(zstandard, "train_dictionary", raise_zstd_error)
    assert (
        train_dictionary([b"a" * 200_000, b"b"]) == b"a" * 200_000 + b"b"
        and "own dictionary" in caplog.text
    )


@pytest.mark.parametrize(
    ("sample", "score"),
    [
        (LabelledSample([], [], 0, 0), 0.5),
        (LabelledSample([], ["a"], 0, 3), 0.8),
        (LabelledSample([""], [""], 1, 1), 0.5),
    ],
)
def test_score_falls_back_to_class_prior_without_informative_examples(
    spark, sample, score
):
    assert classify(
        documents(spark, [(1, "text")]), train_classifier(sample)
    ).first().score == pytest.approx(score)


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = documents(
        spark,
        [
            (1, "a"),
            (2, "b"),
            (3, "c"),
            (4, "long text"),
            (5, None),
            (6, "f"),
            (None, "g"),
        ],
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 0),
        (5, 0),
        (6, None),
        (6, 2),
        (7, 0),
        (None, 0),
    ]
    sample = labelled_sample(
        docs,
        create_df(spark, "doc_id long, quality int", labels),
        per_class=2,
        max_bytes=4,
    )
    assert (
        sample.bad,
        len(set(sample.good) & set("abc")),
        sample.all_bad,
        sample.all_good,
    ) == ([], 2, 2, 3)
