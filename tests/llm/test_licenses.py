"""Tests for patience alignment (hand-written and brute-force checks) and license scanning on injected notices."""

import random
from dataclasses import astuple
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bordereau.llm import presets
from bordereau.llm.license_templates import Template, read_templates, standard_templates
from bordereau.llm.licenses import (
    AnchorIndex,
    best_matches,
    scan_licenses,
    tokenize_words,
)
from bordereau.llm.patience import align, longest_increasing
from tests.llm.corpus import documents, generate_prose, with_edge_case_rows
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import supplied

LICENSE_STATEMENTS = {
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
}
FULL_TEXT_TEMPLATES = [
    template for template in standard_templates() if not template.key_words
]


@pytest.fixture(scope="module")
def index():
    return AnchorIndex(map(astuple, standard_templates()))


def apply_random_edits(rng: random.Random, text: str, edit_rate: float) -> str:
    """Apply synthetic substitutions, deletions or insertions to an `edit_rate` fraction of the words."""
    words = text.split()
    for pos in rng.sample(range(len(words)), max(round(edit_rate * len(words)), 1)):
        words[pos] = rng.choice(
            [rng.choice(words), "", f"{words[pos]} {rng.choice(words)}", "blank"]
        )
    return " ".join(words)


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_optimal(positions):
    subsequence = [pos for _, pos in longest_increasing(list(enumerate(positions)))]
    assert (
        subsequence
        == sorted(subsequence)
        == [pos for pos in positions if pos in subsequence]
    )
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(positions, len(subsequence) + 1)
    )


@given(st.text("abcde", max_size=20), st.text("abcde", max_size=20))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )
    assert len(align(text, text)) == len(text)


@given(
    st.lists(st.integers(0, 12), unique=True), st.lists(st.integers(0, 12), unique=True)
)
def test_alignment_of_unique_words_is_longest_common_subsequence(text, template):
    row = [0] * (len(template) + 1)
    for word in text:
        prev_row, row = row, [0]
        for j, template_word in enumerate(template):
            row.append(
                max(prev_row[j] + (word == template_word), prev_row[j + 1], row[-1])
            )
    assert len(align(text, template)) == row[-1]


def test_repeated_words_become_anchors_when_unique_within_a_gap():
    assert align("x the y cat z the w".split(), "the cat the".split()) == [
        (1, 0),
        (3, 1),
        (5, 2),
    ]


def test_each_template_outranks_similar_licenses_and_matches_consecutive_copies(spark):
    rng = random.Random(1)
    templates = standard_templates()
    texts = [
        f"{generate_prose(rng, 40)} {template.text} {template.text} {generate_prose(rng, 40)}"
        for template in templates
    ]
    result_df = scan_licenses(documents(spark, list(enumerate(texts)))).selectExpr(
        "*", "size(matches) AS n"
    )
    assert collect_sorted_rows(result_df, "doc_id", "licenses", "coverage", "n") == [
        (doc_id, [template.license], 1.0, 2)
        for doc_id, template in enumerate(templates)
    ]


def test_coverage_counts_words_in_order_and_requires_keywords(spark):
    template = Template("Own", "kite", "you may fly this kite on any day but sunday")
    texts = [
        "é: You MAY\n// fly this red kite on a day, but never Monday",
        "you may fly that kite on one day but monday",
        "you may fly this plane on any day but sunday",
        "sunday but day any on kite this fly may you",
    ]
    assert collect_sorted_rows(
        scan_licenses(documents(spark, list(enumerate(texts))), [template]),
        "doc_id",
        "matches",
    ) == [
        (0, [("Own", 0.8, 3, 45)]),
        (1, []),
        (2, []),
        (3, []),
    ]
    with pytest.raises(ValueError, match="key words"):
        scan_licenses(documents(spark, []), [Template("Own", "plane", template.text)])


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("License: MIT", ["MIT"]),
        ("# MIT License\n\nCopyright (c) Some Name", ["MIT"]),
        ("Released under Apache License 2.0", ["Apache-2.0"]),
        ("Licensed under GPLv3", ["GPL-3.0"]),
        ("licenced under the LGPL v2.1 or CC-BY-SA 4.0", ["CC-BY-SA-4.0", "LGPL-2.1"]),
        ("SPDX-License-Identifier: MIT-0", ["MIT-0"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
        ("SPDX-License-Identifier: MIT-CMU", []),
        ("Creative Commons Attribution-NonCommercial 2.5", []),
        ("They lost the license. MIT has not commented on Apache 2.0 servers.", []),
    ],
)
def test_short_form_notices_and_near_misses(index, text, licenses):
    assert sorted(name for name, *_ in index.scan(text)) == licenses


def test_full_text_match_tolerates_any_single_missing_word(index):
    mit_text = next(
        template.text for template in FULL_TEXT_TEMPLATES if template.license == "MIT"
    )
    words = mit_text.split()
    shortened = (" ".join(words[:pos] + words[pos + 1 :]) for pos in range(len(words)))
    for text in (mit_text.replace("sublicense", "sub-license"), *shortened):
        ((name, coverage, _, _),) = index.scan(text)
        assert name == "MIT" and 0.97 < coverage < 1


def test_recall_with_five_percent_of_words_edited(index):
    rng = random.Random(1)
    trials = [
        template
        for template in FULL_TEXT_TEMPLATES
        for _ in range(1 if len(template.text) > 2000 else 8)
    ]
    results = [
        index.scan(
            f"{generate_prose(rng, 30)} {apply_random_edits(rng, trial.text, 0.05)} {generate_prose(rng, 30)}"
        )
        for trial in trials
    ]
    assert all(results)
    assert sum(
        matches[0][0] == trial.license for matches, trial in zip(results, trials)
    ) >= 0.95 * len(trials)


def test_scan_matches_brute_force_alignment():
    rng = random.Random(2)
    templates = [
        template for template in standard_templates() if len(template.text) < 330
    ]
    templates = [
        template
        for template in templates
        if template.license in ("ISC", "MPL-2.0", "GPL-2.0", "GPL-3.0")
    ]
    index = AnchorIndex(map(astuple, templates))
    match_count = 0
    for _ in range(40):
        sampled = rng.choices(
            templates, [len(template.text) for template in templates], k=2
        )
        text = " ".join(
            f"{apply_random_edits(rng, template.text, rng.random() / 3)} {generate_prose(rng, 3)}"
            for template in sampled
        )
        words = tokenize_words(text)
        candidates = (
            (wording, offset)
            for wording in index.wordings
            for offset in range(-wording.span, len(words))
        )
        expected = best_matches(
            text,
            [
                match
                for wording, offset in candidates
                if (match := wording.match_at(words, offset))
            ],
        )
        assert index.scan(text) == expected
        match_count += len(expected)
    assert match_count > 40


def test_reads_templates_from_directory(tmp_path):
    license_text = generate_prose(random.Random(3), 200)
    (tmp_path / "Own-1.0.txt").write_text(license_text)
    assert AnchorIndex(map(astuple, read_templates(tmp_path))).scan(license_text) == [
        ("Own-1.0", 1.0, 0, len(license_text) - 1)
    ]


def test_edge_case_rows(spark):
    rows = with_edge_case_rows(
        [(0, "Under the MIT licence."), (1, "Students at MIT need no license to fish.")]
    )
    results = collect_sorted_rows(
        scan_licenses(documents(spark, rows)), "license", "coverage", "doc_id"
    )
    assert results[-3:] == [("MIT", 1.0, None), ("MIT", 1.0, 0), ("MIT", 1.0, 9100)]
    assert [row[:2] for row in results[:-3]] == [(None, 0.0)] * (len(rows) - 3)
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_preset_detects_license_statements_in_supplied_documents(spark):
    rows = collect_sorted_rows(
        presets.read_table(spark, supplied("sf0.01"), "documents"), "doc_id", "text"
    )
    licenses_by_doc = dict(
        collect_sorted_rows(
            presets.license_matches(spark, supplied("sf0.01")), "doc_id", "licenses"
        )
    )
    assert licenses_by_doc == {
        doc_id: [
            name for statement, name in LICENSE_STATEMENTS.items() if statement in text
        ]
        for doc_id, text in rows
    }
