"""Detect benchmark contamination in documents by approximate substring matching.

An item allowed `k` errors is split into `k + 1` pieces, at least one of which must match exactly. Candidates are
verified with Myers' algorithm (see `pigeonhole`). The corpus is searched in one scan regardless of benchmark size.
Benchmarks of up to `block_chars` characters are broadcast to avoid a shuffle. Larger ones are joined by `piece_join`.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    expr,
    length,
    size,
)

from bordereau.llm.documents import (
    row_digest,
    is_line_subset,
    keyed,
    line_hashes,
    drop_key_columns,
)
from bordereau.llm.piece_join import PieceTables
from bordereau.llm.pigeonhole import PieceIndex
from bordereau.llm.tasks import WorkerSingleton, sanitize_text, apply_text_udf
from bordereau.operators.joins import lookup, bloom_anti_join
from bordereau.sources.scratch import materialize

ERROR_RATE = 0.1
# Building the index of a broadcast benchmark takes about 100 bytes per character in every Python worker.
BLOCK_CHARS = 2_000_000

_MATCHES_SCHEMA = "matches array<struct<item_id: long, distance: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated`, `n_items` and `matches` (structs of `item_id` and `distance`).

    `benchmark` has an integer `item_id` and a `text`. An item matches if its edit distance to a substring of the
    document is at most `error_rate` times its length, rounded down. Both are lowercased and have whitespace collapsed
    first. There is no minimum item length, so exclude items that could occur in uncontaminated text.

    Null and blank texts on either side never match. Texts of any length are searched in full. Duplicate items count
    once. Null and duplicate ids are preserved. An empty benchmark flags nothing, and empty input gives empty output.
    Other columns of either table are neither read nor returned.
    """
    prepared = _prepare(benchmark, error_rate, block_chars)
    if isinstance(prepared, PieceTables):
        results = lookup(*prepared.search(docs), "identity", "left")
    else:
        results = keyed(docs).withColumn("matches", prepared)
    matches = array_sort(array_distinct(coalesce("matches", array())))
    return results.withColumn("matches", matches).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving all columns unchanged.

    Removing some lines of a benchmark item can let the rest go undetected. Pass the documents from before line
    removal as `uncut` to also drop rows whose lines are a subset of a flagged original with the same id.
    """
    prepared = _prepare(benchmark, error_rate, block_chars)
    filter_rows = (
        _filter_by_join if isinstance(prepared, PieceTables) else _filter_by_matches
    )
    rows = keyed(docs)
    if uncut is not None:
        flagged = filter_rows(prepared, keyed(uncut), flagged=True)
        sources = flagged.select(
            col("doc_id").alias("source_id"), line_hashes("text").alias("source_lines")
        )
        is_subset = is_line_subset(line_hashes("text"), "source_lines")
        rows = bloom_anti_join(
            rows,
            materialize(sources.distinct(), "uncut-leaks"),
            "doc_id",
            "source_id",
            is_subset,
        )
    return drop_key_columns(filter_rows(prepared, rows, flagged=False))


def _prepare(
    benchmark: DataFrame, error_rate: float, block_chars: int
) -> Column | PieceTables:
    """Return a column of matches in `text` if the benchmark is small enough to broadcast, or else its join tables."""
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    if (items.agg(F.sum(length("text") + 1)).first()[0] or 0) > block_chars:
        return PieceTables.of(items, error_rate)
    index = WorkerSingleton(
        benchmark.sparkSession,
        PieceIndex,
        list(map(tuple, items.collect())),
        error_rate,
    )
    return apply_text_udf(partial(_search, index), _MATCHES_SCHEMA, "text")["matches"]


def _filter_by_matches(matches: Column, rows: DataFrame, flagged: bool) -> DataFrame:
    return rows.where((size(matches) > 0) == flagged)


def _filter_by_join(tables: PieceTables, rows: DataFrame, flagged: bool) -> DataFrame:
    leak_keys = tables.search(rows)[1].selectExpr("identity AS leak")
    rows = rows.withColumn("identity", row_digest())
    if flagged:
        return rows.join(leak_keys, expr("identity = leak"), "left_semi")
    return bloom_anti_join(rows, leak_keys, "identity", "leak")


def _search(index: WorkerSingleton[PieceIndex], texts: pa.Array) -> dict:
    return {"matches": index.get().search_all(texts.to_pylist())}
