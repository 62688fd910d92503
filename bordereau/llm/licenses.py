"""Detect license texts and statements in documents by patience alignment against templates. Requires no shuffle.

A template's anchors are its rarest words. They cover more words than a match may omit, so every match contains one.
An inverted index maps the anchors in a text to their templates, and each anchor gives candidate start positions.
Alignment runs at a candidate only if enough template words are nearby, and coverage determines whether it matches.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort, coalesce, get, lit

from bordereau.llm.license_templates import Template, standard_templates
from bordereau.llm.patience import align
from bordereau.llm.tasks import WorkerSingleton, apply_text_udf

MIN_COVERAGE = 0.8

# A token is a sequence of letters or a number. "Version 2.0", "v. 2" and "2" normalize to the same token.
_WORD = re.compile(
    r"(?:[vV](?:ersion|ERSION)?\W{0,12}(?=\d))?([^\W\d_]+|\d+(?:\.\d+)*)"
)
_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    **{f"{family}v": family for family in ("gpl", "lgpl", "agpl", "mpl")},
}
_PLAIN_WORD = re.compile("[a-z]+")
_PLAIN_LETTERS = bytes(
    byte if _PLAIN_WORD.match(chr(byte)) else ord(" ") for byte in range(256)
)
# A name match must not cross a sentence boundary or be a prefix of a longer identifier.
_SENTENCE_END = re.compile(r"\w\w[.!?]\s")
_IDENTIFIER_CONTINUATION = re.compile(r"-(?!only|or-later|licen[cs]e)\w", re.IGNORECASE)
_MATCHES_SCHEMA = (
    "matches array<struct<license: string, coverage: double, start: int, stop: int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's `doc_id`, best `license` and `coverage`, distinct `licenses`, and `matches` sorted best first.

    Coverage is the fraction of a template's words aligned with the text, ignoring case, punctuation and layout. A
    match must reach `min_coverage` and may be up to 50% longer than its template (25% for a name). Overlapping matches
    are resolved by score (aligned words minus missing and extra words), with ties broken by license name. `start` and
    `stop` are code point offsets. `templates` defaults to `standard_templates`.

    Texts with no match, including null and empty texts, get a null `license` and coverage 0. Texts are never
    truncated. Rows are scanned independently, so null and duplicate ids pass through, and empty input gives empty
    output. Other columns are neither read nor returned.
    """
    template_tuples = list(
        map(astuple, standard_templates() if templates is None else templates)
    )
    # Also build the index on the driver, so an invalid template fails fast instead of in every task.
    AnchorIndex(template_tuples, min_coverage)
    index = WorkerSingleton(
        docs.sparkSession, AnchorIndex, template_tuples, min_coverage
    )
    result = apply_text_udf(
        lambda texts: {"matches": list(map(index.get().scan, texts.to_pylist()))},
        _MATCHES_SCHEMA,
        "text",
    )
    return docs.select("doc_id", result["matches"].alias("matches")).select(
        "doc_id",
        get("matches", 0)["license"].alias("license"),
        coalesce(get("matches", 0)["coverage"], lit(0.0)).alias("coverage"),
        array_sort(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def tokenize_words(text: str) -> list[str]:
    """Split a text into normalized word tokens for matching."""
    words = " ".join([*_WORD.findall(text), ""]).lower().replace(".0 ", " ").split()
    return (
        words
        if _SPELLINGS.keys().isdisjoint(words)
        else list(map(_SPELLINGS.get, words, words))
    )


@dataclass(frozen=True, order=True)
class Match:
    """An alignment covering word positions `first` to `last`, inclusive. Better matches sort first."""

    penalty: int
    license: str
    first: int
    last: int
    coverage: float
    is_name: bool


class CompiledTemplate:
    """A tokenized template. A match must align at least `needs` words and cover at most `span` words of text."""

    def __init__(self, template: Template, min_coverage: float):
        self.license = template.license
        self.words = tokenize_words(template.text)
        self.places = _index_word_positions(self.words)
        self.key_words = set(tokenize_words(template.key_words))
        if not self.words or not self.key_words <= self.places.keys():
            raise ValueError(
                f"a template of {template.license} needs a text, which must hold all its key words"
            )
        self.needs = max(math.ceil(min_coverage * len(self.words) - 1e-9), 1)
        self.span = len(self.words) + len(self.words) // (4 if self.key_words else 2)
        cumulative_counts = accumulate(
            sorted(map(len, self.places.values()), reverse=True)
        )
        self.needs_different = 1 + sum(
            count < self.needs for count in cumulative_counts
        )
        self.leeway = len(self.words) // 16 + 1

    def anchors(self, frequency: Counter) -> list[str]:
        """Return just enough of the rarest words that every match contains one, preferring ASCII alphabetic words."""
        longest_first = sorted(
            self.key_words or self.places, key=lambda word: (-len(word), word)
        )
        rarest_first = sorted(
            longest_first, key=lambda word: (not _is_plain(word), frequency[word])
        )
        cumulative_counts = accumulate(
            (len(self.places[word]) for word in rarest_first), initial=0
        )
        max_missing = 0 if self.key_words else len(self.words) - self.needs
        return [
            word
            for word, count in zip(rarest_first, cumulative_counts)
            if count <= max_missing
        ]

    def match_near(self, words: list[str], offset: int) -> Match | None:
        """Return the best `match_at` result at or near `offset`, since insertions and deletions shift anchors."""
        if (match := self.match_at(words, offset)) and match.penalty == -len(
            self.words
        ):
            return match
        shifts = {
            sign * step
            for sign in (-1, 1)
            for step in (1, 2, self.leeway, 2 * self.leeway)
        }
        return min(
            filter(
                None,
                [match, *(self.match_at(words, offset + shift) for shift in shifts)],
            ),
            default=None,
        )

    def match_at(self, words: list[str], offset: int) -> Match | None:
        """Return the best alignment over several windows around a candidate starting at word position `offset`."""
        matches = []
        # Try narrow windows too, since surrounding words can cause anchors to misalign.
        for margin in sorted({0, self.leeway, self.span - len(self.words)}):
            start = max(offset - margin, 0)
            pairs = align(
                words[start : max(offset + len(self.words) + margin, 0)], self.words
            )
            if len(pairs) >= self.needs and self.key_words <= {
                self.words[pos] for _, pos in pairs
            }:
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                coverage = len(pairs) / len(self.words)
                edits = len(self.words) + last + 1 - first - 2 * len(pairs)
                if last - first < self.span:
                    matches.append(
                        Match(
                            edits - len(pairs),
                            self.license,
                            first,
                            last,
                            coverage,
                            bool(self.key_words),
                        )
                    )
                if not edits:
                    break
        return min(matches, default=None)

    def possible_starts(
        self, words: list[str], positions: dict[str, list[int]]
    ) -> list[bool]:
        """Return a mask over word positions that is False where no match can start.

        The next `span` words must contain enough template words, and the surrounding block must contain them in
        order. The order check distinguishes licenses of the same family without running an alignment.
        """
        deltas = [0] * (len(words) + 1)
        for word in self.places.keys() & positions.keys():
            for pos, lagged_pos in zip(
                positions[word], [-1] * len(self.places[word]) + positions[word]
            ):
                deltas[max(pos - self.span, lagged_pos) + 1] += 1
                deltas[pos + 1] -= 1
        can_start = [overlap >= self.needs for overlap in accumulate(deltas)]
        for start in range(0, len(words), self.span):
            block = slice(start, start + self.span)
            if (
                any(can_start[block])
                and self._longest_common(words[start : start + 2 * self.span])
                < self.needs
            ):
                can_start[block] = [False] * len(can_start[block])
        return can_start

    def _longest_common(self, words: list[str]) -> int:
        """Return the longest common subsequence length, an upper bound on any alignment (Crochemore et al., 2001)."""
        unmatched = all_ones = (1 << len(self.words)) - 1
        for mask in filter(None, map(self._masks.get, words)):
            unmatched = (unmatched + (unmatched & mask) | unmatched & ~mask) & all_ones
        return len(self.words) - unmatched.bit_count()

    @cached_property
    def _masks(self) -> dict[str, int]:
        return {
            word: sum(1 << pos for pos in positions)
            for word, positions in self.places.items()
        }


class AnchorIndex:
    """Inverted index from anchor words to templates, built from tuples of `Template` fields."""

    def __init__(
        self,
        templates: Iterable[tuple[str, str, str]],
        min_coverage: float = MIN_COVERAGE,
    ):
        self.wordings = [
            CompiledTemplate(Template(*fields), min_coverage) for fields in templates
        ]
        frequency = Counter(
            word for template in self.wordings for word in template.words
        )
        self._vocabulary = frequency.keys() | _SPELLINGS.keys()
        self._assumed = {
            word: count for word, count in frequency.items() if not _is_plain(word)
        }
        self._postings = defaultdict(list)
        for template in self.wordings:
            for word in template.anchors(frequency):
                self._postings[word].append(template)

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """Return (license, coverage, start, stop) for each match, best first."""
        counts = self._rough_counts(text)
        candidates = defaultdict(list)
        for word in counts.keys() & self._postings.keys():
            for template in self._postings[word]:
                candidates[template].append(word)
        if not (
            viable := [
                template for template in candidates if _may_match(counts, template)
            ]
        ):
            return []
        positions = _index_word_positions(words := tokenize_words(text))
        matches = [
            match
            for template in viable
            for match in _matches(template, candidates[template], words, positions)
        ]
        return best_matches(text, matches)

    def _rough_counts(self, text: str) -> Counter:
        """Compute fast upper bounds on template word counts. Words that aren't ASCII alphabetic are assumed present."""
        words = text.lower().encode().translate(_PLAIN_LETTERS).decode().split()
        counts = Counter(filter(self._vocabulary.__contains__, words))
        for spelling in counts.keys() & _SPELLINGS.keys():
            counts[_SPELLINGS[spelling]] += counts[spelling]
        dict.update(counts, self._assumed)
        return counts


def best_matches(text: str, matches: list[Match]) -> list[tuple[str, float, int, int]]:
    """Greedily select the best non-overlapping matches, in the format returned by `AnchorIndex.scan`."""
    selected = []
    covered = set()
    spans = [word.span() for word in _WORD.finditer(text)] if matches else []
    for match in sorted(matches):
        start = spans[match.first][0]
        stop = spans[match.last][1]
        positions = range(match.first, match.last + 1)
        is_invalid = match.is_name and (
            _SENTENCE_END.search(text, start, stop)
            or _IDENTIFIER_CONTINUATION.match(text, stop)
        )
        if not is_invalid and covered.isdisjoint(positions):
            covered.update(positions)
            selected.append((match.license, match.coverage, start, stop))
    return selected


def _index_word_positions(words: list[str]) -> dict[str, list[int]]:
    positions: dict[str, list[int]] = {}
    for pos, word in enumerate(words):
        positions.setdefault(word, []).append(pos)
    return positions


def _is_plain(word: str) -> bool:
    return bool(_PLAIN_WORD.fullmatch(word))


def _may_match(counts: Counter, template: CompiledTemplate) -> bool:
    if (
        len(counts) < template.needs_different
        or not template.key_words <= counts.keys()
    ):
        return False
    shared_words = counts.keys() & template.places.keys()
    clipped_counts = (
        min(counts[word], len(template.places[word])) for word in shared_words
    )
    return (
        len(shared_words) >= template.needs_different
        and sum(clipped_counts) >= template.needs
    )


def _matches(
    template: CompiledTemplate,
    anchors: list[str],
    words: list[str],
    positions: dict[str, list[int]],
) -> Iterator[Match]:
    """Yield matches, trying offsets with the most anchor votes first. Skip offsets whose anchors are all matched."""
    prefix_sums = list(
        accumulate(template.possible_starts(words, positions), initial=0)
    )
    votes = defaultdict(list)
    for word in anchors:
        for pos in positions.get(word, ()):
            if prefix_sums[pos + 1] > prefix_sums[max(pos + 1 - template.span, 0)]:
                for template_pos in template.places[word]:
                    votes[pos - template_pos].append(pos)
    covered, tried_bands = set(), set()
    for offset in sorted(votes, key=lambda offset: (-len(votes[offset]), offset)):
        # Try each band once, since the windows of one attempt also cover neighboring offsets.
        if (
            band := offset // template.leeway
        ) not in tried_bands and not covered.issuperset(votes[offset]):
            tried_bands.add(band)
            if match := template.match_near(words, offset):
                covered.update(range(match.first, match.last + 1))
                yield match
