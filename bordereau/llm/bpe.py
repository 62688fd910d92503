"""Byte pair encoding and decoding of whole documents, matching the `tokenizers` library exactly.

Each text is encoded by tree concatenation (see `merges`): the leaves are encoded together, then merged up to the
root. Texts of at most `split_bytes` are encoded in the scan task. Longer texts are split into subtrees that are
distributed across the cluster, with only the final merges in one task, so a huge text does not cause a straggler.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, sha2

from bordereau.llm.arrays import (
    binary_array,
    chunk_ranges,
    to_byte_buffers,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from bordereau.llm.documents import shuffle_partitions
from bordereau.llm.tasks import (
    BATCH_BYTES,
    WorkerSingleton,
    arrow_schema,
    sanitize_text,
    split_text_batches,
)
from bordereau.llm.vocabulary import Vocabulary, check_supported

SPLIT_BYTES = 1 << 16

_PART_KEY_SCHEMA = "doc_id long, digest string, part long"


def encode(
    docs: DataFrame,
    tokenizer: str,
    *,
    round_trip: bool = False,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Encode each text with the `tokenizer` definition, returning `doc_id`, `n_tokens` and the token `ids`.

    No special tokens, truncation or padding are applied. `round_trip` adds a `decoded` column in the same pass.
    Null and empty texts produce no tokens. Texts and words may be of any length. Null and duplicate document ids and
    duplicate rows are preserved, and empty input gives empty output. Other columns are neither read nor returned.
    """
    check_supported(tokenizer)
    ddl = "doc_id long, n_tokens long, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    vocabulary = WorkerSingleton(docs.sparkSession, Vocabulary, tokenizer)
    schema = arrow_schema(ddl)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    is_long = octet_length("text") > split_bytes
    encoded_long_texts = (
        texts.where(is_long)
        # The digest distinguishes different texts that share an id.
        .withColumn("digest", sha2("text", 256))
        .mapInArrow(
            partial(_split_texts, vocabulary, split_bytes),
            f"{_PART_KEY_SCHEMA}, prepared binary",
        )
        .repartition(shuffle_partitions(docs.sparkSession), "doc_id", "digest", "part")
        .mapInArrow(
            partial(_encode_parts, vocabulary), f"{_PART_KEY_SCHEMA}, tokens array<int>"
        )
        .repartition("doc_id", "digest")
        .sortWithinPartitions("doc_id", "digest", "part")
        .mapInArrow(partial(_merge_parts, vocabulary, schema), ddl)
    )
    return (
        texts.where(~is_long)
        .mapInArrow(partial(_encode_texts, vocabulary, schema), ddl)
        .union(encoded_long_texts)
    )


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each row's token `ids`, including special tokens, and return `doc_id` and `text`.

    If the tokenizer definition has no decoder, token strings are joined with spaces. Null and unknown ids are
    skipped, and a null list decodes to an empty string.
    """
    check_supported(tokenizer)
    rows = tokens.select(col("doc_id").cast("long"), col("ids").try_cast("array<int>"))
    vocabulary = WorkerSingleton(tokens.sparkSession, Vocabulary, tokenizer)
    return rows.mapInArrow(partial(_decode, vocabulary), "doc_id long, text string")


def _build_result_batch(
    vocabulary: Vocabulary, schema: pa.Schema, doc_ids, encoded: list[np.ndarray]
) -> pa.RecordBatch:
    ids = vocabulary.ids(encoded)
    decoded = [vocabulary.decode(ids)] if "decoded" in schema.names else []
    return pa.record_batch([doc_ids, ids.value_lengths(), ids, *decoded], schema)


def _encode_texts(
    shared: WorkerSingleton[Vocabulary],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        vocabulary = shared.get()
        yield _build_result_batch(
            vocabulary,
            schema,
            batch["doc_id"],
            vocabulary.merges.encode(vocabulary.prepare(batch["text"])),
        )


def _split_texts(
    shared: WorkerSingleton[Vocabulary], size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        data, offsets = to_byte_buffers(shared.get().prepare(batch["text"]))
        counts = np.maximum(-(-np.diff(offsets) // size), 1)
        row_ids = np.repeat(np.arange(len(batch)), counts)
        part_ids = concat_ranges(np.zeros_like(counts), counts)
        prepared = binary_array(
            data, np.append(offsets[row_ids] + size * part_ids, len(data))
        ).cast(pa.binary())
        keys = batch.select(["doc_id", "digest"]).take(row_ids)
        yield keys.append_column("part", pa.array(part_ids)).append_column(
            "prepared", prepared
        )


def _encode_parts(
    shared: WorkerSingleton[Vocabulary], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, "prepared"):
        encoded = shared.get().merges.encode(batch["prepared"])
        tokens = list_array(
            np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))
        )
        yield batch.drop_columns("prepared").append_column("tokens", tokens)


def _merge_parts(
    shared: WorkerSingleton[Vocabulary],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    for (doc_id, _), doc_rows in groupby(
        rows, lambda row: (row[0].as_py(), row[1].as_py())
    ):
        parts, row_count = {}, 0
        for _, _, part_id, tokens in doc_rows:
            parts[part_id.as_py()], row_count = tokens.values.to_numpy(), row_count + 1
        result = _build_result_batch(
            shared.get(),
            schema,
            [doc_id],
            shared.get().merges.concatenate([list(parts.values())]),
        )
        # Each duplicate input row contributes a copy of every part, so emit one result per copy.
        yield from [result] * (row_count // len(parts))


def _decode(
    shared: WorkerSingleton[Vocabulary], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunk_ranges(
            batch["ids"].value_lengths().fill_null(0).to_numpy(), BATCH_BYTES // 4
        ):
            chunk = batch[start:stop]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text": shared.get().decode(chunk["ids"])}
            )
