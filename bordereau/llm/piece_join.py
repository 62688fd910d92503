"""Join-based pigeonhole matching that scales to benchmarks of any size by keeping their pieces in a table.

Only two bounded-size structures are broadcast: the benchmark's most frequent n-grams, which determine the split
points, and a Bloom filter of the seeds. A single corpus scan materializes every seed hit with a few characters of
context. Hits are joined to the distinct probes, with hot seeds salted to mitigate skew. Only hits that pass the probe
check are joined to their benchmark items and then to the document text for verification.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
)

from bordereau.llm.documents import row_digest
from bordereau.llm.edit_distance import Slices, least_distances
from bordereau.llm.pigeonhole import (
    CONTEXT,
    Pieces,
    SeedFilter,
    allowed_errors,
    hash_ngrams,
    normalized,
)
from bordereau.llm.tasks import (
    WorkerSingleton,
    arrow_schema,
    sanitize_text,
    apply_text_udf,
    sparse_batch,
    split_text_batches,
)
from bordereau.operators.joins import HotKeys, lookup, salted_lookup
from bordereau.sources.scratch import materialize, materialize_with_metrics

# Each entry takes 16 bytes. Less frequent n-grams are treated as having a count of 1.
_MAX_COMMON_NGRAMS = 500_000

_PIECES_SCHEMA = "item long, length long, offset long, seed long, seed_length long, probe string, errors long"
# Each row is either a document (`text` is set only if it has hits) or a hit (`seed` is not null).
_SCAN_SCHEMA = (
    "identity binary, doc_id long, text string, place long, seed long, context string"
)


@dataclass(frozen=True)
class PieceTables:
    """A benchmark split into pieces and materialized for reuse across searches."""

    items: DataFrame
    pieces: DataFrame
    seeds: WorkerSingleton[SeedFilter]

    @classmethod
    def of(cls, benchmark: DataFrame, error_rate: float) -> PieceTables:
        spark = benchmark.sparkSession
        prepared_col = apply_text_udf(
            partial(_prepare, error_rate), "sought string, allowed long", "text"
        )
        items = (
            benchmark.select("item_id", prepared_col.alias("item"))
            .select("item_id", "item.*")
            .where("sought != ''")
        )
        items = materialize(
            items.distinct().withColumn("item", monotonically_increasing_id()),
            "benchmark-items",
        )

        partial_counts = (
            items.select("sought")
            .distinct()
            .mapInArrow(_count_ngrams, "gram long, count long")
        )
        ngram_counts = (
            partial_counts.groupBy("gram")
            .agg(F.sum("count").alias("count"))
            .where("count > 1")
        )
        common_ngrams = (
            ngram_counts.orderBy(desc("count"), "gram")
            .limit(_MAX_COMMON_NGRAMS)
            .toArrow()
            .sort_by("gram")
        )
        split_items = partial(
            _split_into_pieces,
            WorkerSingleton(
                spark, list, [column.to_numpy() for column in common_ngrams.columns]
            ),
            error_rate,
        )
        pieces, metrics = materialize_with_metrics(
            items.mapInArrow(split_items, _PIECES_SCHEMA),
            "benchmark-pieces",
            size=count("*"),
            lengths=collect_set("seed_length"),
        )
        bitmap = _build_seed_bitmap(pieces, SeedFilter.address_bits(metrics["size"]))
        return cls(
            items,
            pieces,
            WorkerSingleton(spark, SeedFilter, bitmap, sorted(metrics["lengths"])),
        )

    def search(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return two DataFrames: `doc_id` and `identity` for every row, and `matches` for each matched identity."""
        texts = docs.select(
            row_digest().alias("identity"),
            col("doc_id").cast("long"),
            sanitize_text("text").alias("text"),
        )
        scanned = materialize(
            texts.mapInArrow(
                partial(_scan_for_seeds, self.seeds, arrow_schema(_SCAN_SCHEMA)),
                _SCAN_SCHEMA,
            ),
            "hits",
        )
        doc_rows = scanned.where("seed IS NULL")
        hits = scanned.where("seed IS NOT NULL").drop("doc_id", "text")
        hot_keys = HotKeys.find(hits, ["seed"], spread_by="identity")
        salted_join = partial(
            salted_lookup, hot=hot_keys.values["seed"], spread_by=hot_keys.spread_by
        )

        probe_keys = ["seed", "probe", "errors"]
        hits_with_probes = salted_join(
            hits, self.pieces.select(probe_keys).distinct(), ["seed"]
        )
        filtered_hits = hits_with_probes.where(
            _distance("probe", "context") <= col("errors")
        ).drop("context")
        item_hits = salted_join(filtered_hits, self.pieces, probe_keys).withColumn(
            "origin", expr("place - offset")
        )
        # Group nearby hits for the same item into one candidate span so they are verified only once.
        spans = item_hits.groupBy(
            "identity", "item", "length", expr("origin div length AS band")
        )
        spans = materialize(
            spans.agg(F.min("origin").alias("low"), F.max("origin").alias("high")),
            "candidates",
        )

        with_items = lookup(spans, self.items, "item").withColumn(
            "start", expr("greatest(low - allowed, 0)")
        )
        with_texts = lookup(
            doc_rows.where("text IS NOT NULL").select("identity", "text"),
            with_items,
            "identity",
        )
        passage = expr(
            "substring(text, int(start + 1), int(high + length + allowed - start))"
        )
        verified = with_texts.withColumn(
            "distance", _distance("sought", passage)
        ).where("distance <= allowed")
        min_distances = verified.groupBy("identity", "item", "item_id").agg(
            F.min("distance").alias("distance")
        )
        matches = min_distances.groupBy("identity").agg(
            collect_set(struct("item_id", "distance")).alias("matches")
        )
        return doc_rows.select("doc_id", "identity"), materialize(matches, "leaks")


def _distance(pattern: Column | str, text: Column | str) -> Column:
    @arrow_udf("int")
    def min_edit_distance(patterns: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            least_distances(
                Slices.of(patterns.to_pylist()), Slices.of(texts.to_pylist())
            ),
            pa.int32(),
        )

    # Mark the UDF nondeterministic so Spark evaluates it once, without duplicating it into pushed-down filters or joins.
    return min_edit_distance.asNondeterministic()(pattern, text)


def _build_seed_bitmap(pieces: DataFrame, address_bits: int) -> np.ndarray:
    bit_indices = pieces.select(
        shiftrightunsigned("seed", 64 - address_bits).alias("bit")
    )
    nonzero_words = (
        bit_indices.groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(1 << address_bits - 6, "<i8")
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitmap.view(np.uint8)


def _prepare(error_rate: float, texts: pa.Array) -> dict:
    patterns = list(map(normalized, texts.to_pylist()))
    return {
        "sought": patterns,
        "allowed": allowed_errors(
            np.array(list(map(len, patterns)), np.int64), error_rate
        ),
    }


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, "sought"):
        yield pa.record_batch(
            list(np.unique_counts(hash_ngrams(batch["sought"].to_pylist()))),
            ["gram", "count"],
        )


def _split_into_pieces(
    common: WorkerSingleton[list], error_rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, "sought"):
        pieces = Pieces(batch["sought"].to_pylist(), error_rate, common.get())
        (probes, _, errors), items = pieces.probes(), pieces.items[pieces.owners]
        yield pa.record_batch(
            {
                "item": batch["item"].take(pieces.owners),
                "length": items.lengths,
                "offset": pieces.seed_starts - items.starts,
                "seed": pieces.seeds,
                "seed_length": pieces.seed_lengths,
                "probe": probes,
                "errors": errors,
            }
        )


def _scan_for_seeds(
    seeds: WorkerSingleton[SeedFilter],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator:
    make_batch = partial(sparse_batch, schema)
    for batch in split_text_batches(batches):
        texts = list(map(normalized, batch["text"].to_pylist()))
        corpus, joined_text, has_hits = (
            Slices.of(texts),
            "".join(texts),
            np.zeros(len(texts), bool),
        )
        for doc_indices, positions, lengths, seed_hashes in seeds.get().hits(corpus):
            has_hits[doc_indices] = True
            windows = corpus[doc_indices].within(
                positions - CONTEXT, positions + lengths + CONTEXT
            )
            contexts = [
                joined_text[start:stop]
                for start, stop in zip(windows.starts.tolist(), windows.stops.tolist())
            ]
            relative_positions = positions - corpus.starts[doc_indices]
            yield make_batch(
                identity=batch["identity"].take(doc_indices),
                place=relative_positions,
                seed=seed_hashes,
                context=contexts,
            )
        yield make_batch(
            identity=batch["identity"],
            doc_id=batch["doc_id"],
            text=pa.array(texts, pa.string(), ~has_hits),
        )
