"""Remove passages that appear in an earlier document, using exact matching of sliding word windows.

A window's minimiser is the minimum hash of its word trigrams, so identical windows share a minimiser, as do most
adjacent windows. Each such run of adjacent windows is shuffled to its minimiser's bucket as one string, a super-k-mer
(Li et al., "Memory efficient minimum substring partitioning", 2013). This shuffles each word about three times
instead of once per window. Each bucket is then sorted to group identical windows.

Skew handling affects partitioning, never the result. Duplicates within a batch are resolved before the shuffle.
Windows with a very frequent minimiser are partitioned by their own hash. Buckets that are still too large are sorted
in chunks, and a salted aggregation finds the duplicates across chunks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, length, octet_length

from bordereau.llm.compression_classifier import train_dictionary
from bordereau.llm.documents import KEY, keyed, shuffle_partitions, with_group_minimum
from bordereau.llm.tasks import (
    LARGE_BATCH_BYTES,
    arrow_schema,
    sanitize_text,
    split_text_batches,
)
from bordereau.llm.words import WHITE_SPACE, WordBatch, mix64
from bordereau.sources.scratch import materialize

# Target bytes of input text per bucket. Buckets are processed in chunks of _CHUNK_SIZE_FACTOR times this size.
BUCKET_BYTES = 2 << 20
_CHUNK_SIZE_FACTOR = 5

_MINIMISER_WORDS = 3
# The sample only affects partitioning and compression. These limits bound the fitted state sent to every task.
_SAMPLE_BYTES = 16 << 20
_MAX_COMMON_MINIMISERS = 50_000
_MIN_OCCURRENCES = 16
_DICTIONARY_STRINGS = 20_000
_DICTIONARY_STRING_BYTES = 1024

_WORD_AND_SPACE = re.compile(f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*")
_MATCHES_SCHEMA = "doc_id long, version int, start int, stop int, open_window binary"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start: int, stop: int>>"


def dedup_substrings(
    docs: DataFrame, window_words: int = 13, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `n_words`, `n_removed`, and removed word `spans`.

    A word and its trailing whitespace are removed if it is in a window of `window_words` words that also appears in
    a document with a lower id. Windows are taken from the original input and compared byte for byte. Spans are
    zero-based word offsets with an exclusive `stop`.

    Null text is treated as empty, and long texts are never truncated. Rows with the same id are not deduplicated
    against each other, so duplicate rows get identical results. Rows with a null id pass through and are excluded
    from matching. Empty input gives empty output. Other columns are neither read nor returned.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    keyed_docs = keyed(docs).select(*KEY, sanitize_text("text").alias("text"))
    spans = _find_duplicate_spans(
        keyed_docs.where("doc_id IS NOT NULL"), window_words, bucket_bytes
    )
    # A document has at most one span per start offset and length, so its text length bounds the collected set.
    spans_by_doc = spans.groupBy(*KEY).agg(
        expr("collect_set(shiftleft(bigint(start), 32) + stop) AS spans")
    )
    return keyed_docs.join(spans_by_doc, KEY, "left").mapInArrow(
        partial(_remove_spans_from_batches, arrow_schema(_RESULT_SCHEMA)),
        _RESULT_SCHEMA,
    )


def _find_duplicate_spans(
    docs: DataFrame, window_words: int, bucket_bytes: int
) -> DataFrame:
    partitioner = _fit_partitioner(docs, window_words, bucket_bytes)
    matches = materialize(
        docs.mapInArrow(partitioner.pack, "bucket long, parcel binary")
        .repartitionById(
            shuffle_partitions(docs.sparkSession), col("bucket").cast("int")
        )
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(
                _find_bucket_duplicates,
                partitioner,
                _CHUNK_SIZE_FACTOR * bucket_bytes,
                arrow_schema(_MATCHES_SCHEMA),
            ),
            _MATCHES_SCHEMA,
        ),
        "repeated-spans",
    )
    unresolved = with_group_minimum(
        matches.where("open_window IS NOT NULL"), ["open_window"], "doc_id", min_size=2
    )
    return matches.where("open_window IS NULL").unionByName(
        unresolved.where("doc_id > minimum").drop("minimum")
    )


def _fit_partitioner(
    docs: DataFrame, window_words: int, bucket_bytes: int
) -> _WindowPartitioner:
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    # Round up so that every partition gets the same number of buckets.
    num_partitions = shuffle_partitions(docs.sparkSession)
    num_buckets = num_partitions * math.ceil(
        total_bytes / bucket_bytes / num_partitions
    )
    base_partitioner = _WindowPartitioner(
        window_words, num_buckets, np.zeros(0, np.int64), b""
    )
    sample = docs.sample(min(_SAMPLE_BYTES / total_bytes, 0.1), seed=1)
    sample = materialize(
        sample.mapInArrow(base_partitioner.describe, "minimiser long, words binary"),
        "minimisers",
    )
    minimiser_counts = sample.groupBy("minimiser").count()
    hot_keys = minimiser_counts.where(
        col("count") >= max(sample.count() / num_buckets, _MIN_OCCURRENCES)
    )
    hot_keys = hot_keys.orderBy(desc("count")).limit(_MAX_COMMON_MINIMISERS).collect()
    training_rows = (
        sample.where(length("words") <= _DICTIONARY_STRING_BYTES)
        .limit(_DICTIONARY_STRINGS)
        .collect()
    )
    return replace(
        base_partitioner,
        common=np.array([row.minimiser for row in hot_keys], np.int64),
        dictionary=train_dictionary([bytes(row.words) for row in training_rows]),
    )


@dataclass(frozen=True)
class _WindowPartitioner:
    """Groups windows into super-k-mers and serializes them as one compressed payload per batch and bucket."""

    window_words: int
    buckets: int
    common: np.ndarray
    dictionary: bytes

    def super_kmers(
        self, words: WordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start offset, word count and minimiser of each run of windows sharing a minimiser."""
        window_starts, text_indices = words.windows(self.window_words)
        prefix_hashes = words.running_hash()
        ngram_size = min(_MINIMISER_WORDS, self.window_words)
        min_hashes = mix64(
            prefix_hashes[ngram_size:] - prefix_hashes[:-ngram_size]
        ).view(np.int64)
        covered_words = ngram_size
        while covered_words < self.window_words:
            step = min(
                covered_words - ngram_size + 1, self.window_words - covered_words
            )
            min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
            covered_words = covered_words + step
        minimisers = min_hashes[window_starts]
        is_hot = np.isin(minimisers, self.common)
        minimisers[is_hot] = (
            prefix_hashes[window_starts[is_hot] + self.window_words]
            - prefix_hashes[window_starts[is_hot]]
        ).view(np.int64)

        is_run_start = np.ones(len(window_starts), bool)
        is_run_start[1:] = (minimisers[1:] != minimisers[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        run_starts = np.flatnonzero(is_run_start)
        lengths = np.diff(run_starts, append=len(window_starts)) + self.window_words - 1
        return (
            text_indices[run_starts],
            window_starts[run_starts],
            lengths,
            minimisers[run_starts],
        )

    def describe(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one (minimiser, words) row per super-k-mer."""
        for batch in split_text_batches(batches):
            words = WordBatch.of(batch["text"])
            _, starts, lengths, minimisers = self.super_kmers(words)
            kmers = pa.array(words.phrases(starts, lengths), pa.binary())
            yield pa.record_batch({"minimiser": minimisers, "words": kmers})

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield bucket payloads: one line per super-k-mer, then their metadata (id, version, start, word count)."""
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(self.dictionary), write_dict_id=False
        )
        for batch in split_text_batches(batches, limit=LARGE_BATCH_BYTES):
            words = WordBatch.of(batch["text"])
            text_indices, starts, lengths, minimisers = self.super_kmers(words)
            doc_ids, versions = (batch[name].to_numpy()[text_indices] for name in KEY)
            metadata = np.stack(
                [
                    doc_ids,
                    versions.view(np.uint32),
                    starts - words.offsets[text_indices],
                    lengths,
                ]
            )
            kmers = np.fromiter(words.phrases(starts, lengths), object, len(starts))

            # Known duplicates of an earlier document need no matching, so they can go to any bucket without their text.
            is_duplicate = _duplicate_mask(
                pa.array(kmers, pa.large_binary())
                .dictionary_encode()
                .indices.to_numpy(),
                doc_ids,
            )
            kmers[is_duplicate], minimisers[is_duplicate] = b"", doc_ids[is_duplicate]
            buckets = (mix64(minimisers.view(np.uint64)) % self.buckets).view(np.int64)
            order = np.argsort(buckets, kind="stable")
            unique_buckets, bucket_starts = np.unique(buckets[order], return_index=True)
            groups = (
                order[start:stop]
                for start, stop in pairwise([*bucket_starts, len(order)])
            )
            payloads = [
                _compress_payload(compressor, kmers[group], metadata[:, group])
                for group in groups
            ]
            yield pa.record_batch(
                {"bucket": unique_buckets, "parcel": pa.array(payloads, pa.binary())}
            )


def _compress_payload(
    compressor: zstandard.ZstdCompressor, kmers: np.ndarray, metadata: np.ndarray
) -> bytes:
    # Split into byte planes, the metadata is mostly runs of equal values and compresses well in a separate block.
    byte_planes = np.ascontiguousarray(metadata.T, "<i8").view(np.uint8).T.tobytes()
    stream = compressor.compressobj()
    compressed_text = stream.compress(len(byte_planes).to_bytes(8) + b"\n".join(kmers))
    return (
        compressed_text
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        + stream.compress(byte_planes)
        + stream.flush()
    )


def _unpack(
    decompressor: zstandard.ZstdDecompressor, payload: bytes
) -> tuple[bytes, np.ndarray]:
    content = decompressor.decompressobj().decompress(payload)
    metadata_offset = len(content) - int.from_bytes(content[:8])
    byte_planes = np.frombuffer(content, np.uint8, offset=metadata_offset).reshape(
        32, -1
    )
    return content[8:metadata_offset], np.ascontiguousarray(byte_planes.T).view("<i8")


def _duplicate_mask(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of entries whose document id exceeds their group's minimum. Groups are numbered from 0."""
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _find_bucket_duplicates(
    routing: _WindowPartitioner,
    part_bytes: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(routing.dictionary)
    )
    rows = (
        (bucket.as_py(), payload.as_py())
        for batch in batches
        for bucket, payload in zip(*batch.columns)
    )
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        chunk, chunk_size, is_whole_bucket = [], 0, True
        for _, payload in bucket_rows:
            if chunk_size > part_bytes:
                yield from _find_duplicate_windows(
                    chunk, routing.window_words, schema, whole=False
                )
                chunk, chunk_size, is_whole_bucket = [], 0, False
            chunk.append(_unpack(decompressor, payload))
            chunk_size += len(chunk[-1][0])
        yield from _find_duplicate_windows(
            chunk, routing.window_words, schema, is_whole_bucket
        )


def _find_duplicate_windows(
    chunk: list[tuple[bytes, np.ndarray]],
    window_words: int,
    schema: pa.Schema,
    whole: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in `chunk`, plus its unresolved windows unless it is a `whole` bucket."""
    words = WordBatch.of(
        pa.array(
            [kmer for lines, _ in chunk for kmer in lines.split(b"\n")],
            pa.large_binary(),
        )
    )
    doc_ids, versions, starts, lengths = np.concatenate(
        [metadata for _, metadata in chunk]
    ).T

    def build_match_batch(
        indices: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
        unresolved_windows=None,
    ) -> pa.RecordBatch:
        columns = [
            doc_ids[indices],
            versions[indices].astype(np.int32),
            start,
            stop,
            unresolved_windows or pa.nulls(len(indices)),
        ]
        return pa.record_batch(columns, schema)

    known_duplicates = np.flatnonzero(words.counts == 0)
    yield build_match_batch(
        known_duplicates, starts[known_duplicates], (starts + lengths)[known_duplicates]
    )

    window_starts, kmer_indices = words.windows(window_words)
    doc_offsets = starts[kmer_indices] + window_starts - words.offsets[kmer_indices]
    window_indices, group_ids = words.equal_windows(window_starts, window_words)
    duplicates = window_indices[
        _duplicate_mask(group_ids, doc_ids[kmer_indices[window_indices]])
    ]
    is_run_start = np.ones(len(duplicates), bool)
    is_run_start[1:] = (np.diff(duplicates) != 1) | (
        np.diff(kmer_indices[duplicates]) != 0
    )
    yield build_match_batch(
        kmer_indices[duplicates[is_run_start]],
        doc_offsets[duplicates[is_run_start]],
        doc_offsets[duplicates[np.roll(is_run_start, -1)]] + window_words,
    )

    if not whole:
        unresolved = np.delete(np.arange(len(window_starts)), duplicates)
        unresolved_windows = list(
            words.phrases(window_starts[unresolved], window_words)
        )
        yield build_match_batch(
            kmer_indices[unresolved],
            doc_offsets[unresolved],
            doc_offsets[unresolved] + window_words,
            unresolved_windows,
        )


def _remove_spans_from_batches(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        spans_by_doc = [
            _merged(packed_spans or ()) for packed_spans in batch["spans"].to_pylist()
        ]
        texts = [
            _remove_spans(text, spans) if spans else text
            for text, spans in zip(batch["text"].to_pylist(), spans_by_doc)
        ]
        removed_counts = [
            sum(stop - start for start, stop in spans) for spans in spans_by_doc
        ]
        yield pa.record_batch(
            [
                batch["doc_id"],
                texts,
                WordBatch.of(batch["text"]).counts,
                removed_counts,
                spans_by_doc,
            ],
            schema,
        )


def _merged(packed_spans: Iterable[int]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, stop in (divmod(span, 1 << 32) for span in sorted(packed_spans)):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], stop)
        else:
            spans.append((start, stop))
    return spans


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    words = _WORD_AND_SPACE.findall(text)
    gaps = pairwise([(0, 0), *spans, (len(words), len(words))])
    indent = text[: len(text) - len(text.lstrip(WHITE_SPACE))]
    return indent + "".join(
        "".join(words[prev_stop:next_start]) for (_, prev_stop), (next_start, _) in gaps
    )
