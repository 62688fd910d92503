"""Deduplicate lines and runs of consecutive lines using only built-in Spark functions.

A window is `min_lines` consecutive lines, or fewer if they contain at least `min_words`, such as one long paragraph.
Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash of each window, so two texts sharing a
run that meets either threshold are guaranteed to share a fingerprint within it. Positions are joined on fingerprint
and extended left and right. Each is matched only to the earliest position with the same extension, which avoids
all-pairs comparison: a line found in a third of the documents costs no more than any other. Overlapping or adjacent
matches are then merged into runs.

Isolated duplicate lines below these thresholds are not covered by that guarantee. An optional second pass
deduplicates the lines that remain after the runs are removed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from bordereau.llm.documents import KEY, keyed, drop_key_columns, with_group_minimum
from bordereau.llm.words import WHITE_SPACE
from bordereau.sources.scratch import materialize

MIN_LINES = 2
MIN_WORDS = 50


def dedup_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int | None = MIN_WORDS,
    single_lines: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `n_lines`, `n_removed_lines` and removed `runs`.

    A run is removed if it has at least `min_lines` lines or `min_words` words (unless None) and also starts earlier,
    either in a document with a smaller id or in the same document. Runs are detected on the original input. Lines are
    trimmed and compared by 64-bit hash, and words are split on spaces and tabs. Blank lines neither count toward nor
    end a run, and are removed only inside one. Each run reports its zero-based `first_line` and `last_line`, and the
    `source_doc_id` where the longest duplicate window at its start first occurs.

    If `single_lines` is set, only the first occurrence of each line is kept, regardless of length. Line numbers removed
    outside any run are listed in `single_lines` and counted in both `n_single_lines` and `n_removed_lines`.

    Null text stays null and has zero lines. A fully duplicated text retains only blank lines, if any. Cost is linear
    in text length. Rows with a null id are unchanged and never used as a source. Duplicate rows get identical results,
    and different texts with the same id are ordered by hash. Empty input gives empty output. Other columns are neither
    read nor returned.
    """
    deduped_df = _remove_duplicate_lines(
        keyed(docs), _Windows(min_lines, min_words), single_lines
    )
    single_line_exprs = (
        ["bigint(size(single_lines)) AS n_single_lines", "single_lines"]
        if single_lines
        else []
    )
    return deduped_df.selectExpr(
        "doc_id", "text", "n_lines", "n_removed_lines", "runs", *single_line_exprs
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int | None = MIN_WORDS,
    single_lines: bool = False,
) -> DataFrame:
    """Return all rows and columns of `docs`, with `text` deduplicated as in `dedup_lines`."""
    return drop_key_columns(
        _remove_duplicate_lines(
            keyed(docs), _Windows(min_lines, min_words), single_lines
        )
    )


def line_fingerprints(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int | None = MIN_WORDS
) -> DataFrame:
    """Return `doc_id` and `fingerprint`, the join key in `dedup_lines`, for each position selected by winnowing."""
    windows = _Windows(min_lines, min_words)
    return _winnow(_hash_lines(keyed(docs), windows), windows).select(
        "doc_id", "fingerprint"
    )


@dataclass(frozen=True)
class _Windows:
    """Sliding windows of `min_lines` lines, or fewer with at least `min_words`. They cover every removable run."""

    min_lines: int
    min_words: int | None

    def __post_init__(self):
        if self.min_lines < 1 or (self.min_words is not None and self.min_words < 1):
            raise ValueError("min_lines and min_words must be at least 1")

    def each(self, lines_col: str, func: Callable[[Column, Column], Column]) -> Column:
        """Return an array of `func(window, offset)` for each window in `lines_col`. Offsets are zero-based."""

        def map_windows_at(_: Column, offset: Column) -> Column:
            lengths = sequence(
                lit(1), least(lit(self.min_lines), size(lines_col) - offset)
            )
            runs = transform(
                lengths, lambda length: F.slice(lines_col, offset + 1, length)
            )
            return transform(
                F.filter(runs, self._is_window), lambda window: func(window, offset)
            )

        return flatten(transform(lines_col, map_windows_at))

    def _is_window(self, run: Column) -> Column:
        if self.min_words is None:
            return size(run) == self.min_lines
        n_words = aggregate(run, lit(0), lambda acc, line: acc + line["words"])
        return (size(run) == self.min_lines) | (n_words >= self.min_words)


def _count_words(line: Column) -> Column:
    """Count the words in a trimmed line. If they are separated by single spaces, count those to avoid a regex."""
    has_irregular_spacing = line.contains("  ") | line.contains("\t")
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    return when(has_irregular_spacing, size(split(line, "[ \t]+"))).otherwise(
        n_spaces + 1
    )


def _hash_lines(keyed_df: DataFrame, windows: _Windows) -> DataFrame:
    """Build a `lines` array of line number, hash and, if needed, word count for each row with a non-null id."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        word_count_cols = (
            [] if windows.min_words is None else [_count_words(line).alias("words")]
        )
        return struct(
            line_number.alias("line"), xxhash64(line).alias("hash"), *word_count_cols
        )

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)))
    return keyed_df.where("doc_id IS NOT NULL").select(
        *KEY, transform(trimmed, build_line_struct).alias("lines")
    )


def _filter_blank_lines(lines: Column | str) -> Column:
    return F.filter(lines, lambda line: line["hash"] != xxhash64(lit("")))


def _remove_line_ranges(ranges: str) -> Column:
    """Return `lines` without the sorted, inclusive `first_line` to `last_line` ranges in the array column `ranges`."""
    ends = expr(f"array(-1) || {ranges}.last_line")
    starts = expr(f"{ranges}.first_line || array(size(lines))")
    return flatten(
        zip_with(
            ends,
            starts,
            lambda end, next_start: F.slice("lines", end + 2, next_start - end - 1),
        )
    )


def _winnow(hashed_df: DataFrame, windows: _Windows) -> DataFrame:
    """Return one row per window minimum: its `fingerprint`, and the nearby line numbers and hashes as `context`."""

    def find_min_position(window: Column, offset: Column) -> Column:
        return (
            offset + array_position(window["hash"], array_min(window["hash"]))
        ).cast("int")

    def build_fingerprint(pos: Column) -> Column:
        start = greatest(pos - windows.min_lines + 1, lit(1))
        context = F.slice("lines", start, pos + windows.min_lines - start)
        return struct(
            element_at("lines", pos)["hash"].alias("fingerprint"),
            context.alias("context"),
        )

    positions = array_distinct(windows.each("lines", find_min_position))
    return hashed_df.withColumn("lines", _filter_blank_lines("lines")).select(
        *KEY, inline(transform(positions, build_fingerprint))
    )


def _find_duplicate_windows(fingerprints_df: DataFrame, windows: _Windows) -> DataFrame:
    """Expand each shared fingerprint into the windows containing it, and return all but each one's first occurrence."""
    positions_df = fingerprints_df.withColumn(
        "place", xxhash64(*KEY, col("context")[0]["line"])
    )
    shared_df = with_group_minimum(positions_df, ["fingerprint"], "place", min_size=2)
    context_windows = windows.each("context", lambda window, _: window)
    candidates_df = (
        shared_df.select(*KEY, "fingerprint", explode(context_windows).alias("match"))
        # A window containing a smaller hash is generated from that fingerprint instead.
        .where("array_min(match.hash) = fingerprint").selectExpr(
            "match.hash AS hashes",
            "struct(doc_id, version, match[0].line AS first_line) AS place",
            "element_at(match, -1).line AS last_line",
        )
    )
    return (
        with_group_minimum(
            materialize(candidates_df, "line-matches"), ["hashes"], "place", min_size=2
        )
        .where("place > minimum")
        .selectExpr("place.*", "last_line", "minimum.doc_id AS source_doc_id")
    )


def _runs(matches_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into runs.

    Every window inside a match is also a match. After keeping the longest match per start line, sorting by start
    therefore also sorts by end, so only consecutive matches need to be compared.
    """
    sorted_matches = expr(
        "array_sort(collect_set(struct(first_line, last_line, source_doc_id))) AS matches"
    )
    longest_expr = "filter(matches, (match, i) -> NOT get(matches, i + 1).first_line <=> match.first_line) AS matches"
    merge_expr = """
        zip_with(
            filter(matches, (match, i) -> coalesce(match.first_line > get(matches, i - 1).last_line + 1, true)),
            filter(matches, (match, i) -> coalesce(get(matches, i + 1).first_line > match.last_line + 1, true)),
            (opening, closing) -> named_struct(
                'first_line', opening.first_line, 'last_line', closing.last_line, 'source_doc_id', opening.source_doc_id
            )
        ) AS runs
    """
    return (
        matches_df.groupBy(*KEY)
        .agg(sorted_matches)
        .selectExpr(*KEY, longest_expr)
        .selectExpr(*KEY, merge_expr)
    )


def _find_duplicate_single_lines(hashed_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Find each document's duplicate lines outside its runs. Runs never contain a line's first occurrence."""
    remaining_lines = _filter_blank_lines(
        coalesce(_remove_line_ranges("runs"), "lines")
    )
    lines_df = hashed_df.join(runs_df, KEY, "left").select(
        *KEY, inline(remaining_lines)
    )
    positions_df = materialize(
        lines_df.select("hash", struct(*KEY, "line").alias("place")), "remaining-lines"
    )
    duplicates_df = (
        with_group_minimum(positions_df, ["hash"], "place", min_size=2)
        .where("place > minimum")
        .select("place.*")
    )
    return duplicates_df.groupBy(*KEY).agg(
        array_sort(collect_set("line")).alias("single_lines")
    )


def _remove_duplicate_lines(
    keyed_df: DataFrame, windows: _Windows, single_lines: bool
) -> DataFrame:
    hashed_df = materialize(_hash_lines(keyed_df, windows), "line-hashes")
    duplicates_df = _runs(
        _find_duplicate_windows(
            materialize(_winnow(hashed_df, windows), "line-fingerprints"), windows
        )
    )
    if single_lines:
        runs_df = materialize(duplicates_df, "line-runs")
        duplicates_df = runs_df.join(
            _find_duplicate_single_lines(hashed_df, runs_df), KEY, "full"
        )
    else:
        duplicates_df = duplicates_df.withColumn(
            "single_lines", lit(None).cast("array<int>")
        )
    single_line_runs = "transform(single_lines, line -> struct(line AS first_line, line AS last_line, doc_id AS source_doc_id))"
    deduped_text = when(
        size("cuts") > 0, array_join(_remove_line_ranges("cuts"), "\n")
    ).otherwise(col("text"))
    return (
        keyed_df.join(duplicates_df, KEY, "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("runs", "single_lines")}
        )
        .withColumns(
            {
                "lines": split("text", "\n"),
                "cuts": expr(f"sort_array(runs || {single_line_runs})"),
            }
        )
        .select(
            "doc_id",
            "row",
            deduped_text.alias("text"),
            expr("bigint(coalesce(array_size(lines), 0)) AS n_lines"),
            expr(
                "aggregate(cuts, 0L, (n, cut) -> n + cut.last_line - cut.first_line + 1) AS n_removed_lines"
            ),
            "runs",
            "single_lines",
        )
    )
