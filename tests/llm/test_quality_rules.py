"""Tests for quality metrics against a pure Python reference, and for classification accuracy on held-out data."""

import random
import re
from collections import Counter
from itertools import compress

import pyarrow as pa
import pytest

from bordereau.llm import presets
from bordereau.llm.documents import LabelledSample, labelled_sample
from bordereau.llm.lines import Lines
from bordereau.llm.quality_rules import (
    check_quality,
    drop_low_quality,
    build_labelled_texts,
    train_line_model,
)
from tests.llm.corpus import row_multiset, documents, with_edge_case_rows, split_words
from tests.support.compare import explain_plan, collect_sorted_rows
from tests.support.extracts import supplied

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
PROSE_TEXT = "The ferry left an hour late because fog had settled on the sound.\nNobody on board seemed to mind the delay."
MENU_TEXT = "Shop | Help | Basket\nSign up\nRead more >>\nCookie settings | Privacy policy\nFollow us on social media"


@pytest.fixture(scope="module")
def model():
    return train_line_model(build_labelled_texts())


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_on_random_and_edge_case_rows(spark, model):
    rng = random.Random(1)
    # The long words differ only in the middle, which the word hash ignores.
    fragments = [
        "a ",
        "b ",
        "é|\n",
        " \n",
        "a\t",
        "12345678x12345678 ",
        "12345678y12345678 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(150)]
    texts += [
        " ".join(["a b c d e", *map(str, range(n_filler_words)), "a b c d e"])
        for n_filler_words in (39, 40)
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    quality_df = check_quality(documents(spark, rows), model)
    assert row_multiset(quality_df, *COUNT_COLUMNS) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert quality_df.where("base_failed AND kept").isEmpty()
    assert check_quality(documents(spark, []), model).isEmpty()


def test_filters_documents_by_content_ratio(spark, model):
    docs_df = documents(
        spark,
        [
            (1, PROSE_TEXT),
            (2, f"Log in\n\n{PROSE_TEXT}\n© Some Firm"),
            (3, MENU_TEXT),
            (4, None),
        ],
    )
    assert collect_sorted_rows(
        check_quality(docs_df, model), "doc_id", "kept", "boilerplate_lines"
    ) == [
        (1, True, []),
        (2, True, [0, 4]),
        (3, False, [0, 1, 2, 3, 4]),
        (4, False, []),
    ]
    assert collect_sorted_rows(
        drop_low_quality(docs_df, model, min_content_share=1)
    ) == collect_sorted_rows(docs_df.where("doc_id = 1"))


def test_predictions_match_labels_on_held_out_documents(spark):
    docs_df, labels_df = (
        presets.read_table(spark, supplied("sf0.01"), name)
        for name in ("documents", "labels")
    )
    training_sample = labelled_sample(docs_df, labels_df.where("doc_id % 2 = 0"))
    quality_df = check_quality(
        docs_df, train_line_model(build_labelled_texts(training_sample))
    )
    assert "Exchange" not in explain_plan(quality_df)
    confusion_matrix = row_multiset(
        quality_df.where("NOT base_failed").join(
            labels_df.where("doc_id % 2 = 1"), "doc_id"
        ),
        "quality",
        "kept",
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_model_is_trained_on_untruncated_texts():
    good_text, bad_text = (
        "\n".join(f"{quality} line {i}." for i in range(200))
        for quality in ("Good", "Bad")
    )
    passages = [
        passage
        for example in build_labelled_texts(
            LabelledSample([bad_text], [good_text], 1, 1)
        )
        for passage in example
    ]
    assert {(tuple(good_text.split()), True), (tuple(bad_text.split()), False)} <= {
        (tuple(text.split()), label) for text, label in passages
    }


def test_preset_matches_reference_viterbi_decoding(spark):
    model = presets.line_model(spark, supplied("sf0.01"))
    transition_scores = {(False, True): model.enter[0], (True, False): model.leave[0]}

    def should_keep(text: str) -> bool:
        paths = [(0.0, ())]
        for log_odds in Lines.of(pa.array([text])).features() @ model.node_weights:
            paths = [
                max(
                    (
                        score
                        + log_odds * label
                        + transition_scores.get((*path[-1:], label), 0),
                        (*path, label),
                    )
                    for score, path in paths
                )
                for label in (False, True)
            ]
        line_lengths = [
            length
            for line in text.split("\n")
            if (length := len("".join(split_words(line))))
        ]
        return not reference_counts(text)[-1] and 2 * sum(
            compress(line_lengths, max(paths)[1])
        ) >= sum(line_lengths)

    rows = collect_sorted_rows(
        presets.read_table(spark, supplied("sf0.01"), "documents"), "doc_id", "text"
    )
    results = collect_sorted_rows(
        presets.quality_verdicts(spark, supplied("sf0.01")), *COUNT_COLUMNS, "kept"
    )
    assert results == [
        (doc_id, *reference_counts(text), should_keep(text)) for doc_id, text in rows
    ]
    assert any(not base_failed and not is_kept for *_, base_failed, is_kept in results)
