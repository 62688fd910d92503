"""Aligns two tokenizations of the same texts so that labels or logits can be transferred between them.

`shared_cuts.leaf_groups` splits each text into groups at the token boundaries shared by both tokenizers. A link is
a pair of tokens that overlap by at least one byte, and corpus-wide link counts map the ids of one vocabulary to the other.

A single pass encodes the texts and materializes their token ids along with per-task partial link counts. Only the
partial counts are shuffled, and their size is bounded by the two vocabularies. The most frequent pairs are broadcast.
Any remaining pairs are joined, and because they are rare, that join has no hot keys.
"""

from array import array
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    monotonically_increasing_id,
)

from bordereau.llm.arrays import (
    binary_array,
    to_byte_buffers,
    list_array,
    lengths_to_offsets,
    owners,
    find_sorted_indices,
    row_sums,
)
from bordereau.llm.pretokens import (
    PreTokenCache,
    TokenizerFile,
    open_tokenizer,
    with_leading_space,
)
from bordereau.llm.shared_cuts import leaf_groups, overlaps
from bordereau.llm.tasks import (
    BATCH_BYTES,
    WorkerSingleton,
    arrow_schema,
    sanitize_text,
    sparse_batch,
    split_text_batches,
)
from bordereau.operators.joins import lookup
from bordereau.sources.scratch import materialize, materialize_with_metrics

# Each broadcast pair takes 17 bytes.
MAX_BROADCAST_PAIRS = 1_000_000
# A task flushes its partial link counts once they exceed this many distinct pairs.
_MAX_BUFFERED_PAIRS = 250_000

# Each row holds either a text's token ids from both tokenizers or, if `pair` is set, a partial link count.
_ENCODED_SCHEMA = "doc_id long, a binary, b binary, pair long, count long"
_COUNTS_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
_GROUPS_SCHEMA = "array<struct<a: array<int>, b: array<int>>>"
# Separator after an id in the text format: within one side, after side A, after a group, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")


@dataclass(frozen=True)
class Alignment:
    """Result of `align_tokens`: per-document alignments and corpus-wide pair counts."""

    documents: DataFrame
    pairs: DataFrame


def align_tokens(
    docs: DataFrame,
    tokenizer_a: TokenizerFile,
    tokenizer_b: TokenizerFile,
    as_text: bool = False,
    broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> Alignment:
    """Align two byte-level or SentencePiece encodings of each text, prefixed with a space.

    `pairs` has one row per linked `a_id` and `b_id`, with the link `count` and a `best` flag that is true if no pair
    with that `b_id` has a higher count. `documents` has one row per input row: `doc_id`, the token counts `n_a` and
    `n_b`, `n_groups`, `n_links`, `n_best` (the number of links of best pairs), `count_sum` (the pair counts summed over
    its links), and the `groups` of `a` and `b` ids. `as_text` formats the groups as `1,2|3;4|5,6`. `broadcast_pairs`
    affects performance but not the result.

    Special token strings are treated as plain text. A text that is null or empty, or that does not round-trip through
    both tokenizers, has no tokens and no groups. Texts are never truncated. Null and duplicate document ids are
    preserved, every row contributes to `pairs`, and empty input gives empty output. Other columns are neither read
    nor returned.
    """
    spark = docs.sparkSession
    sides = [
        WorkerSingleton(spark, _TokenCodec, *astuple(tokenizer))
        for tokenizer in (tokenizer_a, tokenizer_b)
    ]
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text("text").alias("text")
    )
    staged = texts.mapInArrow(
        partial(_encode, sides, arrow_schema(_ENCODED_SCHEMA)), _ENCODED_SCHEMA
    )
    staged = materialize(
        staged.withColumn("row", monotonically_increasing_id()), "token-ids"
    )
    encoded = staged.where("pair IS NULL").drop("pair", "count")
    partial_counts = staged.where("pair IS NOT NULL")

    counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    counts = counts.selectExpr(
        "pair",
        "int(shiftright(pair, 32)) AS a_id",
        "int(pair & 4294967295) AS b_id",
        "count",
    )
    # Window partitions are bounded: each id has at most one row per id in the other vocabulary.
    counts = counts.withColumn(
        "best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )
    pairs, metrics = materialize_with_metrics(counts, "token-pairs", size=count("*"))

    threshold = (
        _find_count_threshold(pairs, broadcast_pairs)
        if metrics["size"] > broadcast_pairs
        else 0
    )
    common_pairs = (
        pairs.where(col("count") >= threshold)
        .select("pair", "count", "best")
        .toArrow()
        .sort_by("pair")
    )
    common = WorkerSingleton(
        spark, _PairCounts, *(column.to_numpy() for column in common_pairs.columns)
    )
    if threshold:
        rare_links = encoded.mapInArrow(
            partial(_find_rare_links, sides, common), "row long, pair long"
        )
        aggregates = count_if("best").alias("n_best"), F.sum("count").alias("count_sum")
        rare_totals = (
            lookup(rare_links, pairs.where(col("count") < threshold), "pair")
            .groupBy("row")
            .agg(*aggregates)
        )
        encoded = encoded.join(
            materialize(rare_totals, "rare-links"), "row", "left"
        ).fillna(0, ["n_best", "count_sum"])
    else:
        encoded = encoded.withColumns({"n_best": lit(0), "count_sum": lit(0)})
    ddl = f"{_COUNTS_SCHEMA}, groups {'string' if as_text else _GROUPS_SCHEMA}"
    documents = encoded.mapInArrow(
        partial(_align_batches, sides, common, as_text, arrow_schema(ddl)), ddl
    )
    return Alignment(documents, pairs.drop("pair"))


def _find_count_threshold(pairs: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most `max_pairs` pairs have a count at or above it."""
    histogram = dict(pairs.groupBy(length(F.bin("count"))).count().collect())
    return min(
        1 << bits
        for bits in range(64)
        if sum(
            n_pairs for bit_length, n_pairs in histogram.items() if bit_length > bits
        )
        <= max_pairs
    )


@dataclass(frozen=True)
class _TokenBatch:
    """One tokenizer's output for a batch: token `ids`, per-text `offsets` into them, and token byte boundaries (`cuts`)."""

    ids: np.ndarray
    offsets: np.ndarray
    cuts: np.ndarray


class _TokenCodec:
    """A tokenizer wrapper that packs token ids into bytes, using two bytes per id if the vocabulary is small enough."""

    def __init__(self, name: str, content: bytes):
        self._tokenizer = tokenizer = open_tokenizer(name, content, plain_specials=True)
        self._spellings = pa.array(tokenizer.spellings(), pa.large_binary())
        self._sizes = pc.binary_length(self._spellings).to_numpy()
        self._type = typecode = "H" if len(self._sizes) <= 1 << 16 else "I"
        self._cache = PreTokenCache(
            lambda misses: (
                array(typecode, ids).tobytes() for ids in tokenizer.encode(misses)
            )
        )

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's packed token ids and whether they decode to that text with a leading space."""
        prefixed = with_leading_space(texts)
        pre_tokens = self._tokenizer.split(
            texts if self._tokenizer.adds_space else prefixed
        )
        distinct, indices = self._cache.look_up(pre_tokens.values)
        packed = _joined(
            pa.array(distinct, pa.large_binary()).take(indices),
            pre_tokens.offsets.to_numpy(),
        )
        ids, offsets = self._unpack(packed)
        return packed, pc.equal(_joined(self._spellings.take(ids), offsets), prefixed)

    def tokens(self, packed: pa.Array) -> _TokenBatch:
        ids, offsets = self._unpack(packed)
        return _TokenBatch(
            ids.astype(np.int64), offsets, lengths_to_offsets(self._sizes.take(ids))
        )

    @cached_property
    def numerals(self) -> pa.Array:
        """Lookup table of every token id as a decimal string followed by each of the `_SEPARATORS`."""
        return pa.array(
            [
                f"{token_id}{separator}"
                for token_id in range(len(self._sizes))
                for separator in _SEPARATORS
            ]
        )

    def _unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffers(packed)
        return data.view(self._type), offsets // np.dtype(self._type).itemsize


class _PairCounts:
    """Sorted lookup table of the broadcast pairs. Missing pairs have a count of 0."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray, is_best: np.ndarray):
        self._pairs = pairs
        self._counts = np.append(counts, 0)
        self._best = np.append(is_best, False)

    def look_up(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        encoded = pa.array(links).dictionary_encode()
        indices = find_sorted_indices(self._pairs, encoded.dictionary.to_numpy()).take(
            encoded.indices.to_numpy()
        )
        return self._counts[indices], self._best[indices]


def _joined(parts: pa.Array, offsets: np.ndarray) -> pa.LargeBinaryArray:
    data, starts = to_byte_buffers(parts)
    return binary_array(data, starts[offsets])


def _encode(
    sides: list[WorkerSingleton[_TokenCodec]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    link_counts = empty_counts = schema.empty_table().select(["pair", "count"])

    def build_counts_batch() -> pa.RecordBatch:
        return sparse_batch(
            schema,
            pair=link_counts["pair"].to_numpy(),
            count=link_counts["count"].to_numpy(),
        )

    for batch in split_text_batches(batches):
        packed, round_trips = zip(*(side.get().encode(batch["text"]) for side in sides))
        a, b = (
            pc.if_else(pc.and_(*round_trips), ids.cast(pa.binary()), b"")
            for ids in packed
        )
        encoded = sparse_batch(schema, doc_id=batch["doc_id"], a=a, b=b)
        yield encoded
        if (
            len(link_counts := _accumulate_link_counts(link_counts, sides, encoded))
            > _MAX_BUFFERED_PAIRS
        ):
            yield build_counts_batch()
            link_counts = empty_counts
    yield build_counts_batch()


def _accumulate_link_counts(
    link_counts: pa.Table,
    sides: list[WorkerSingleton[_TokenCodec]],
    encoded: pa.RecordBatch,
) -> pa.Table:
    links = pa.chunked_array(
        [_links(a, b)[0] for _, a, b in _decode_batches(sides, [encoded])]
    )
    combined = pa.concat_tables(
        [
            link_counts,
            pa.table(pc.value_counts(links).flatten(), link_counts.column_names),
        ]
    )
    return (
        combined.group_by("pair", use_threads=False)
        .aggregate([("count", "sum")])
        .rename_columns(link_counts.column_names)
    )


def _decode_batches(
    sides: list[WorkerSingleton[_TokenCodec]], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield batches small enough to fit in the CPU cache, each with the unpacked tokens of both sides."""
    for batch in split_text_batches(batches, "a", BATCH_BYTES // 4):
        yield batch, *(
            side.get().tokens(batch[name]) for side, name in zip(sides, "ab")
        )


def _links(a: _TokenBatch, b: _TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's two token ids packed into one integer, and per-text offsets into the links."""
    a_indices, b_indices = overlaps(a.cuts, b.cuts)
    return a.ids[a_indices] << 32 | b.ids[b_indices], np.searchsorted(
        a_indices, a.offsets
    )


def _find_rare_links(
    sides: list[WorkerSingleton[_TokenCodec]],
    common: WorkerSingleton[_PairCounts],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, a, b in _decode_batches(sides, batches):
        links, offsets = _links(a, b)
        is_rare = common.get().look_up(links)[0] == 0
        yield pa.record_batch(
            {"row": batch["row"].take(owners(offsets)[is_rare]), "pair": links[is_rare]}
        )


def _align_batches(
    sides: list[WorkerSingleton[_TokenCodec]],
    common: WorkerSingleton[_PairCounts],
    as_text: bool,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, a, b in _decode_batches(sides, batches):
        a_groups, b_groups = leaf_groups(a.cuts, b.cuts, a.offsets)
        group_offsets = np.searchsorted(a_groups, a.offsets)
        if as_text:
            id_strings = max((side.get().numerals for side in sides), key=len)
            groups = _joined(
                id_strings.take(_interleave_ids(a, a_groups, b, b_groups)),
                a.offsets + b.offsets,
            )
        else:
            id_lists = list_array(a.ids, a_groups), list_array(b.ids, b_groups)
            groups = list_array(
                pc.make_struct(*id_lists, field_names=["a", "b"]), group_offsets
            )
        links, link_offsets = _links(a, b)
        counts, is_best = common.get().look_up(links)
        sizes = map(np.diff, (a.offsets, b.offsets, group_offsets, link_offsets))
        n_best = row_sums(is_best, link_offsets) + batch["n_best"].to_numpy()
        count_sum = row_sums(counts, link_offsets) + batch["count_sum"].to_numpy()
        yield pa.record_batch(
            [batch["doc_id"], *sizes, n_best, count_sum, groups], schema
        )


def _interleave_ids(
    a: _TokenBatch, a_groups: np.ndarray, b: _TokenBatch, b_groups: np.ndarray
) -> np.ndarray:
    """Return indices into `_TokenCodec.numerals` for all token ids, in the order of the text format."""
    n_separators = len(_SEPARATORS)
    ends = a.offsets + b.offsets
    indices = np.empty(ends[-1], np.int64)
    indices[np.arange(len(a.ids)) + np.repeat(b_groups[:-1], np.diff(a_groups))] = (
        n_separators * a.ids
    )
    indices[np.arange(len(b.ids)) + np.repeat(a_groups[1:], np.diff(b_groups))] = (
        n_separators * b.ids
    )
    indices[a_groups[1:] + b_groups[:-1] - 1] += _SEPARATORS.index("|")
    indices[a_groups[1:] + b_groups[1:] - 1] += _SEPARATORS.index(";")
    indices[np.unique(ends)[1:] - 1] += _SEPARATORS.index("") - _SEPARATORS.index(";")
    return indices
