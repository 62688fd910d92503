"""Per-line counts and shape features for a batch of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bordereau.llm.arrays import owners, is_duplicated, row_sums
from bordereau.llm.words import WordBatch

REPEAT_WINDOW = 5

# UTF-8 byte classes. Unlisted bytes, such as lowercase letters and non-ASCII lead bytes, count as "letter".
_BYTE_CLASSES = {
    "letter": b"",
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&",
    "divider": b"|<>",
    "exclamation": b"!",
    "stop": b'.?"',
    "other_mark": b"+/=@[\\]^_`{}~",
    "uncounted": b" " + bytes(range(0x80, 0xC0)),
}
_CLASS_OF_BYTE = np.zeros(256, np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _CLASS_OF_BYTE[list(_members)] = _number

# Boilerplate phrases typical of menus, notices and footers.
_BOILERPLATE_PATTERN = (
    r"(?i)cookie|privacy policy|terms of (use|service)|rights reserved|copyright|©|sign (in|up)|log ?in\b|subscribe"
    r"|newsletter|click here|read more|share (on|this)|follow us|contact us|about us|skip to|advertisement|javascript"
)


@dataclass(frozen=True)
class Lines:
    """Statistics for non-blank lines. `offsets` marks the text boundaries; every other field has one value per line.

    `places` are line indices within the batch and `numbers` are line indices within each text. Both count blank lines.
    """

    offsets: np.ndarray
    places: np.ndarray
    numbers: np.ndarray
    words: np.ndarray
    repeat_words: np.ndarray
    doubled_words: np.ndarray
    characters: dict[str, np.ndarray]
    ends_sentence: np.ndarray
    duplicate: np.ndarray
    cues: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        split_texts = pc.split_pattern(texts, "\n")
        lines = split_texts.flatten()
        offsets = split_texts.offsets.to_numpy()
        words = WordBatch.of(lines)
        line_indices = np.flatnonzero(words.counts)
        text_indices = owners(offsets)[line_indices]

        is_duplicate = np.ones(len(line_indices), bool)
        line_codes = lines.dictionary_encode().indices.to_numpy()[line_indices]
        is_duplicate[
            np.unique(text_indices * len(lines) + line_codes, return_index=True)[1]
        ] = False

        byte_classes = _CLASS_OF_BYTE.take(words.data)
        byte_offsets = words.starts[words.offsets]
        bin_indices = np.repeat(
            np.arange(len(lines)) * len(_BYTE_CLASSES), np.diff(byte_offsets)
        )
        bin_indices += byte_classes
        counts = np.bincount(
            bin_indices, minlength=len(lines) * len(_BYTE_CLASSES)
        ).reshape(-1, len(_BYTE_CLASSES))
        hashes = np.diff(words.running_hash())
        return cls(
            offsets=np.searchsorted(line_indices, offsets),
            places=line_indices,
            numbers=line_indices - offsets[text_indices],
            words=words.counts[line_indices],
            repeat_words=row_sums(
                _in_repeated_window(words.regrouped(offsets)), words.offsets
            )[line_indices],
            doubled_words=row_sums(
                _is_adjacent_duplicate(hashes, words.offsets[line_indices]),
                words.offsets,
            )[line_indices],
            characters=dict(zip(_BYTE_CLASSES, counts[line_indices].T)),
            ends_sentence=np.isin(
                words.data[byte_offsets[line_indices + 1] - 2],
                list(_BYTE_CLASSES["stop"]),
            ),
            duplicate=is_duplicate,
            cues=pc.count_substring_regex(lines, _BOILERPLATE_PATTERN).to_numpy()[
                line_indices
            ],
        )

    @property
    def word_chars(self) -> np.ndarray:
        """The number of code points in each line's words."""
        return sum(
            counts for name, counts in self.characters.items() if name != "uncounted"
        )

    def features(self) -> np.ndarray:
        """Return a feature matrix with one row per line. Features are bounded, so they saturate for very long lines."""
        n_chars = self.word_chars
        counts = [
            self.characters[name]
            for name in ("symbol", "divider", "exclamation", "other_mark")
        ]
        counts += [self.repeat_words, self.doubled_words, 8 * self.cues]
        ratios = [count / self.words for count in counts]
        ratios += [
            self.characters["upper"] / n_chars,
            self.characters["digit"] / n_chars,
        ]
        shape_features = [
            np.ones(len(n_chars)),
            self.words <= 3,
            self.words <= 8,
            self.ends_sentence,
            self.duplicate,
        ]
        shape_features += [
            (self.words <= 8) & ~self.ends_sentence,
            self.words / (self.words + 20),
        ]
        # Scale up the ratios so the ridge penalty does not over-regularize the most predictive features.
        return np.column_stack(
            [*shape_features, *(4 * np.minimum(ratio, 1) for ratio in ratios)]
        )


def _is_adjacent_duplicate(hashes: np.ndarray, line_starts: np.ndarray) -> np.ndarray:
    equals_previous = hashes == np.roll(hashes, 1)
    equals_previous[line_starts] = False
    return equals_previous


def _in_repeated_window(words: WordBatch) -> np.ndarray:
    window_starts, text_indices = words.windows(REPEAT_WINDOW)
    window_indices, group_ids = words.equal_windows(
        window_starts, REPEAT_WINDOW, scope=text_indices
    )
    covered = np.zeros(words.offsets[-1], bool)
    covered[
        window_starts[window_indices[is_duplicated(group_ids)], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return covered
