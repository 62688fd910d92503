"""Quality filter that keeps documents that are long enough, not repetitive, and mostly content.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate from its shape features and
its neighbours. All work runs in the task that scans the document, so there is no shuffle.
"""

import random
import textwrap
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from bordereau.llm import starter_lines
from bordereau.llm.arrays import chunk_ranges, list_array, lengths_to_offsets, row_sums
from bordereau.llm.crf import Crf, Forest
from bordereau.llm.documents import LabelledSample
from bordereau.llm.lines import Lines
from bordereau.llm.tasks import BATCH_BYTES, apply_text_udf

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# A text as (passage, is_content) pairs, where each passage consists of whole lines.
LabelledText = Sequence[tuple[str, bool]]

_VERDICT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, content_share double, boilerplate_lines array<int>
"""
# Number of texts generated per class from the starter lines, and the maximum number of lines per text.
_STARTER_TEXTS, _STARTER_LINES = 300, 6


def train_line_model(examples: Sequence[LabelledText]) -> Crf:
    """Fit the CRF to labelled texts, either your own or those from `build_labelled_texts`."""
    sizes = np.array(
        [sum(len(passage) for passage, _ in example) for example in examples]
    )
    batches = (
        _featurize_examples(examples[start:stop])
        for start, stop in chunk_ranges(sizes, BATCH_BYTES)
    )
    features, line_counts, labels = map(np.concatenate, zip(*batches))
    return Crf.fit(Forest.of_chains(features, lengths_to_offsets(line_counts)), labels)


def _featurize_examples(
    examples: Sequence[LabelledText],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line features, the number of lines per text, and the line labels."""
    lines = Lines.of(
        pa.array(
            ["\n".join(passage for passage, _ in example) for example in examples],
            pa.string(),
        )
    )
    passages = [pair for example in examples for pair in example]
    labels = np.repeat(
        [label for _, label in passages],
        [passage.count("\n") + 1 for passage, _ in passages],
    )
    return lines.features(), np.diff(lines.offsets), labels[lines.places].astype(bool)


def build_labelled_texts(sample: LabelledSample | None = None) -> list[LabelledText]:
    """Build training texts when only document-level labels, or no labels, are available.

    Lines of good documents are labelled as content, and lines of bad ones as boilerplate. Texts from both classes are
    concatenated so that the CRF also learns label transitions. `starter_lines` adds typical web page boilerplate.
    """
    rng = random.Random(0)
    good, bad = (
        [
            "\n".join(rng.sample(lines, rng.randint(1, _STARTER_LINES)))
            for _ in range(_STARTER_TEXTS)
        ]
        for lines in (starter_lines.CONTENT, starter_lines.BOILERPLATE)
    )
    if sample:
        # Bad documents are usually the minority class, so oversample them to balance the classes.
        good = good + sample.good
        bad = bad + sample.bad * max(
            round(len(sample.good) / max(len(sample.bad), 1)), 1
        )
    return list(_splice_examples(good, bad, rng))


def _splice_examples(
    good: list[str], bad: list[str], rng: random.Random
) -> Iterator[LabelledText]:
    for text in bad:
        yield [(text, False)]
    for content in good:
        if rng.random() < 0.25:
            # Hard-wrapped prose is still content, even though few of its lines end a sentence.
            content = textwrap.fill(content, rng.choice([72, 200, 1000]))
        prefix, suffix = (
            [(rng.choice(bad), False)] * (rng.random() < 0.2) for _ in range(2)
        )
        yield [*prefix, (content, True), *suffix]


def quality_verdict(
    text: Column | str, model: Crf, min_content_share: float = 0.5
) -> Column:
    """Return the quality columns of `check_quality` as a single struct column."""
    return apply_text_udf(
        partial(_evaluate_quality, model, min_content_share), _VERDICT_SCHEMA, text
    )


def check_quality(
    docs: DataFrame, model: Crf, min_content_share: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics and `kept` flag.

    `word_chars` counts the code points in words, `n_symbols` the characters in `#*$%&|<>`, `n_dup_lines` the lines
    that contain a word and duplicate an earlier line, and `n_repeat_words` the words in 5-grams that occur more than
    once in the text. `base_failed` flags texts with fewer than 10 words or more than 20% repeated words. Any other
    text is kept if at least `min_content_share` of its word characters are in content lines. `boilerplate_lines`
    holds zero-based line numbers.

    A null or blank text gets zero counts and fails. Long texts are never truncated. Rows are evaluated independently,
    so null and duplicate ids pass through, and empty input gives empty output. Other columns are neither read nor
    returned.
    """
    verdict = quality_verdict("text", model, min_content_share)
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, model: Crf, min_content_share: float = 0.5
) -> DataFrame:
    """Filter to the rows that pass `check_quality`, leaving all columns unchanged."""
    return docs.where(quality_verdict("text", model, min_content_share)["kept"])


def _evaluate_quality(model: Crf, min_content_share: float, texts: pa.Array) -> dict:
    lines = Lines.of(texts)
    doc_sums = partial(row_sums, offsets=lines.offsets)
    is_content = model.viterbi(lines.features(), lines.offsets)
    n_words = doc_sums(lines.words)
    word_chars = doc_sums(lines.word_chars)
    n_repeat_words = doc_sums(lines.repeat_words)
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    content_share = doc_sums(lines.word_chars * is_content) / np.maximum(word_chars, 1)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": doc_sums(lines.characters["symbol"] + lines.characters["divider"]),
        "n_dup_lines": doc_sums(lines.duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "boilerplate_lines": list_array(
            lines.numbers[~is_content].astype(np.int32),
            lengths_to_offsets(doc_sums(~is_content)),
        ),
    }
