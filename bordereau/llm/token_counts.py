"""Counts tokens map-side, using a two-tier lookup of each pre-token's token count.

The first tier is a fixed-size broadcast hash table of frequent pre-tokens, probed one batch at a time. Misses fall
back to a per-worker cache in front of the tokenizer library. Pre-tokens are never shuffled. Both tiers compare full
pre-tokens, so their contents affect performance but never the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from bordereau.llm.arrays import to_byte_buffers, row_sums
from bordereau.llm.documents import is_in_ids
from bordereau.llm.pretokens import PreTokenCache, TokenizerFile, open_tokenizer
from bordereau.llm.tasks import (
    WorkerSingleton,
    sanitize_text,
    apply_text_udf,
    split_text_batches,
)
from bordereau.llm.words import mix64

# A key packs a pre-token's bytes and length into two 64-bit words. Longer pre-tokens always miss.
_KEY_BYTES = 15
_LOW_BYTES = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_PROBES = 2


@dataclass(frozen=True)
class TokenCountTable:
    """Hash table from pre-token to token count, using 17 bytes per slot. Each pre-token has two candidate slots."""

    heads: np.ndarray
    tails: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pre_tokens: pa.Array, token_counts: np.ndarray) -> TokenCountTable:
        """Build a half-full table. Earlier pre-tokens take priority on collision, and those with no free slot are dropped."""
        table = cls(
            *(
                np.zeros(2 * len(token_counts) + 1, dtype)
                for dtype in (np.uint64, np.uint64, np.uint8)
            )
        )
        (heads, tails), pending = _pack_keys(pre_tokens), np.arange(len(token_counts))
        for probe in range(_PROBES):
            slots, first_indices = np.unique(
                table._slots(heads[pending], tails[pending], probe), return_index=True
            )
            is_free = table.tails[slots] == 0
            slots = slots[is_free]
            inserted = pending[first_indices[is_free]]
            table.heads[slots], table.tails[slots], table.lengths[slots] = (
                heads[inserted],
                tails[inserted],
                token_counts[inserted],
            )
            pending = np.delete(pending, first_indices[is_free])
        return table

    def look_up(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return each pre-token's token count, or 0 on a miss."""
        heads, tails = _pack_keys(pre_tokens)
        token_counts = np.zeros(len(heads), np.int64)
        pending = slice(None)
        for probe in range(_PROBES):
            slots = self._slots(heads[pending], tails[pending], probe)
            is_match = (self.heads[slots] == heads[pending]) & (
                self.tails[slots] == tails[pending]
            )
            token_counts[pending] = self.lengths[slots] * is_match
            pending = np.flatnonzero(token_counts == 0)
        return token_counts

    def _slots(self, heads: np.ndarray, tails: np.ndarray, probe: int) -> np.ndarray:
        hashes = mix64(heads * 0x9E3779B97F4A7C15 + tails + probe) >> 32
        return (hashes * len(self.lengths) >> 32).view(np.int64)


def build_token_count_table(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    entries: int = 200_000,
    sample_docs: int = 5000,
    max_bytes: int = 16_384,
) -> TokenCountTable:
    """Build a table of the `entries` most frequent pre-tokens in a sample. It can be reused for any similar corpus.

    A single task reads the sample, which has at most `sample_docs` texts of at most `max_bytes` each.
    """
    fraction = min(sample_docs / max(docs.count(), 1), 1.0)
    sampled_ids = [
        row.doc_id
        for row in docs.select("doc_id")
        .sample(fraction, seed=1)
        .dropna()
        .take(sample_docs)
    ]
    texts = docs.where(is_in_ids("doc_id", sampled_ids)).select(
        sanitize_text("text").alias("text")
    )
    sample = texts.where(octet_length("text") <= max_bytes).limit(sample_docs)
    worker_tokenizer = WorkerSingleton(
        docs.sparkSession, open_tokenizer, *astuple(tokenizer)
    )
    frequent = sample.mapInArrow(
        partial(_find_frequent_pre_tokens, worker_tokenizer, entries),
        "pre_token binary, n_tokens byte",
    ).toArrow()
    return TokenCountTable.of(
        frequent["pre_token"].combine_chunks(), frequent["n_tokens"].to_numpy()
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    limit: int = 1024,
    table: TokenCountTable | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (`n_tokens > limit`) for each row.

    Counts match the tokenizer library's, without added special tokens, truncation or padding. Special token strings
    in the text get the library's default handling. `table` must be built for the same tokenizer, and defaults to
    the result of `build_token_count_table` on `docs`.

    A null text is treated as empty and has no tokens. Texts of any length are counted in full. Rows are counted
    independently, so null and duplicate ids are preserved, and empty input gives empty output. Other columns are
    neither read nor returned.
    """
    table = table or build_token_count_table(docs, tokenizer)
    counter = WorkerSingleton(
        docs.sparkSession, CachedTokenCounter, *astuple(tokenizer), *astuple(table)
    )
    counts_col = apply_text_udf(
        lambda texts: counter.get().count(texts), "n_bytes long, n_tokens long", "text"
    )
    doc_counts = docs.select("doc_id", counts_col.alias("counts")).select(
        "doc_id", "counts.*"
    )
    return doc_counts.withColumn("over_limit", col("n_tokens") > limit)


class CachedTokenCounter:
    """Per-worker token counter that checks a `TokenCountTable`, then a cache, before calling the tokenizer."""

    def __init__(self, name: str, content: bytes, *table_arrays: np.ndarray):
        self._tokenizer = open_tokenizer(name, content)
        self._table = TokenCountTable(*table_arrays)
        self.cache = PreTokenCache(
            lambda pre_tokens: map(len, self._tokenizer.encode(pre_tokens))
        )

    def count(self, texts: pa.Array) -> dict:
        pre_tokens = self._tokenizer.split(texts)
        token_counts = self._table.look_up(pre_tokens.values)
        misses = np.flatnonzero(token_counts == 0)
        miss_counts, indices = self.cache.look_up(pre_tokens.values.take(misses))
        token_counts[misses] = np.array(miss_counts, np.int64)[indices.to_numpy()]
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": row_sums(token_counts, pre_tokens.offsets.to_numpy()),
        }


def _pack_keys(pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffers(pre_tokens)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    uint64_view = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=1)
    heads = uint64_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)]
    return (
        heads,
        uint64_view[starts + 8] & _LOW_BYTES[np.clip(sizes - 8, 0, 7)]
        | sizes.view(np.uint64) << 56,
    )


def _find_frequent_pre_tokens(
    opened: WorkerSingleton, entries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = opened.get()
    if batch_counts := [
        pc.value_counts(tokenizer.split(batch["text"]).values)
        for batch in split_text_batches(batches)
    ]:
        partial_counts = pa.Table.from_struct_array(pa.chunked_array(batch_counts))
        partial_counts = partial_counts.filter(
            pc.less_equal(pc.binary_length(partial_counts["values"]), _KEY_BYTES)
        )
        totals = partial_counts.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        frequent = totals.sort_by([("counts_sum", "descending")])["values"][
            :entries
        ].to_pylist()
        token_counts = pa.array(map(len, tokenizer.encode(frequent)), pa.int8())
        yield pa.record_batch(
            {"pre_token": pa.array(frequent, pa.binary()), "n_tokens": token_counts}
        )
