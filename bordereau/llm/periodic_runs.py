"""Detect and collapse consecutively repeated word sequences (periodic runs), common in scraped and generated text.

Words are dictionary-encoded, and `lyndon.cubic_runs` finds their runs using Baier's grouping. A run matches itself
when shifted by one period, so it lies within a span covered by n-grams that are duplicated in the text. Words outside
these spans cannot be in a run and are filtered out before sorting. All work happens in the task that scans the
document.
"""

import re
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, get, when

from bordereau.llm.arrays import binary_array, list_array, concat_ranges, is_duplicated
from bordereau.llm.documents import keyed, drop_key_columns
from bordereau.llm.lyndon import cubic_runs
from bordereau.llm.tasks import apply_text_udf
from bordereau.llm.words import WordBatch

MIN_WORDS = 24
MIN_PERIODS = 3

_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, n_removed long, collapsed string"
_SPACED_WORD = re.compile(rb"\s*+\S++|\s++")


def find_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `runs`, the `strongest` run, `n_removed` and the collapsed `text` for each row.

    A run is a maximal periodic span whose length is at least `min_words` words and at least `min_periods` times its
    smallest `period`. `start` is a zero-based word index, and runs are sorted by start, then period. `strongest` is
    the run with the highest ratio of `length` to `period` (the first on ties), or null if there are no runs. Words
    after the first period of any run are removed along with their leading whitespace, and counted in `n_removed`.

    Null text stays null and has zero words. There is no limit on text or period length. Rows are processed
    independently, so null and duplicate IDs pass through, and empty input gives empty output. Other columns are
    neither read nor returned.
    """

    def pick_stronger_run(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    strongest = aggregate("runs", get("runs", 0), pick_stronger_run).alias("strongest")
    return _with_runs(docs, min_words, min_periods).select(
        "doc_id", "n_words", "runs", strongest, "n_removed", "text"
    )


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Return all rows and columns of `docs`, with runs in `text` collapsed as described in `find_runs`."""
    return drop_key_columns(_with_runs(docs, min_words, min_periods))


def word_runs(words: WordBatch, min_words: int, min_periods: int) -> np.ndarray:
    """Return a (start, period, length) row for each run in a batch of texts. Starts are batch-level word indices."""
    # The part of a run after its first period occurs twice, and the two occurrences together cover the run.
    window_size = min_words - min_words // min_periods
    window_starts, text_indices = words.windows(window_size)
    prefix_hashes = words.running_hash()
    duplicate_starts = window_starts[
        is_duplicated(
            prefix_hashes[window_starts + window_size]
            - prefix_hashes[window_starts]
            + text_indices.view(np.uint64)
        )
    ]
    positions = concat_ranges(
        duplicate_starts,
        np.minimum(np.diff(duplicate_starts, append=words.offsets[-1]), window_size),
    )

    # Concatenate the candidate spans into one sequence, separated by unique sentinel symbols.
    encoded = binary_array(words.data, words.starts).take(positions).dictionary_encode()
    boundaries = (
        np.flatnonzero((np.diff(positions) > 1) | np.isin(positions[1:], words.offsets))
        + 1
    )
    runs = cubic_runs(
        np.insert(
            encoded.indices.to_numpy(),
            boundaries,
            len(encoded.dictionary) + np.arange(len(boundaries)),
        )
    )
    runs[:, 0] = np.insert(positions, boundaries, -1)[runs[:, 0]]
    return runs[runs[:, 2] >= np.maximum(min_words, min_periods * runs[:, 1])]


def _with_runs(docs: DataFrame, min_words: int, min_periods: int) -> DataFrame:
    if min_words < 1 or min_periods < 3:
        raise ValueError("min_words must be at least 1, and min_periods at least 3")
    result_col = apply_text_udf(
        partial(_find_runs_in_batch, min_words, min_periods), _RESULT_SCHEMA, "text"
    )
    runs_df = (
        keyed(docs)
        .withColumn("found", result_col)
        .select("doc_id", "row", "text", "found.*")
    )
    return runs_df.withColumn("text", coalesce("collapsed", "text"))


def _find_runs_in_batch(min_words: int, min_periods: int, texts: pa.Array) -> dict:
    """Compute the `_RESULT_SCHEMA` columns for a batch. `collapsed` is null for unchanged texts."""
    words = WordBatch.of(texts)
    starts, periods, lengths = word_runs(words, min_words, min_periods).T
    offsets = np.searchsorted(starts, words.offsets)
    count_by_position = partial(np.bincount, minlength=len(words.starts))
    keep_mask = (
        np.cumsum(
            count_by_position(starts + periods) - count_by_position(starts + lengths)
        )
        == 0
    )
    collapsed = [None] * len(texts)
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(np.diff(offsets)).tolist():
        row_mask = keep_mask[words.offsets[row] : words.offsets[row + 1]]
        collapsed[row] = b"".join(
            compress(
                _SPACED_WORD.findall(texts[row].as_buffer()), [*row_mask.tolist(), True]
            )
        )
        n_removed[row] = len(row_mask) - row_mask.sum()
    relative_starts = starts - np.repeat(words.offsets[:-1], np.diff(offsets))
    runs = list_array(
        pc.make_struct(
            relative_starts, lengths, periods, field_names=["start", "length", "period"]
        ),
        offsets,
    )
    return {
        "n_words": words.counts,
        "runs": runs,
        "n_removed": n_removed,
        "collapsed": collapsed,
    }
