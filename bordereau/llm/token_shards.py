"""Writes and reads a corpus as a single stream of Simple-8b encoded token ids, split into shard files.

A shard is a sequence of frames. A frame consists of little-endian 64-bit integers: `MAGIC`, six section lengths,
and the sections. These are the document ids (trailing null ids are omitted), the documents' offsets into the
frame's token ids, and the four arrays of `simple8b.PackedBlocks`.

Each task attempt writes its own file. The Parquet table `manifest`, which Spark commits last, lists the frames of
the successful attempts. Readers rely only on the manifest, so a lost executor leaves at most an orphaned file.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from bordereau.llm.arrays import binary_array, list_array
from bordereau.llm.documents import keyed, shuffle_partitions
from bordereau.llm.simple8b import PackedBlocks
from bordereau.llm.tasks import (
    LARGE_BATCH_BYTES,
    WorkerSingleton,
    arrow_schema,
    sanitize_text,
    split_text_batches,
)
from bordereau.llm.tokenizer_files import LibraryEncoder
from bordereau.operators.ordered import OrderedGroups, running_sum
from bordereau.sources.files import IncompleteOutputError, Location, escape_glob
from bordereau.sources.scratch import materialize

MAGIC = b"SIMPLE8B"

_NUM_SECTIONS = 6
_MANIFEST_SCHEMA = "file string, offset long, length long, first_doc_id long, n_docs long, n_tokens long"


def write_token_shards(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int
) -> DataFrame:
    """Tokenize each text using `tokenizer_json`, append `end_id`, and write the token ids in `doc_id` order.

    Returns the manifest, with one row per frame: `file`, byte `offset` and `length`, `first_doc_id`, `n_docs`,
    `n_tokens` and its `start` position in the stream. `folder` must be new or empty, and on a file system accessible
    to both Spark and PyArrow.

    A null or empty text is encoded as just `end_id`, and a text is never split across frames. Every row is written:
    null ids sort last, and rows with the same id are ordered by text hash. Empty input gives an empty manifest.
    Columns other than `doc_id` and `text` are neither read nor written.
    """
    spark = docs.sparkSession
    target = Location(docs.sparkSession, folder)
    if target.is_file() or target.count():
        raise FileExistsError(f"{folder} is not empty")
    sort_keys = [asc_nulls_last("doc_id"), "version"]
    sorted_docs = (
        keyed(docs)
        .drop("row")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "text")
    )
    encoder = WorkerSingleton(spark, LibraryEncoder, tokenizer_json)
    write_partition = partial(
        _write_shard, target.uri(), encoder, end_id, arrow_schema(_MANIFEST_SCHEMA)
    )
    frames = materialize(
        sorted_docs.select("doc_id", sanitize_text("text").alias("text")).mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        ),
        "frames",
    )

    stream = OrderedGroups.of(
        frames.withColumn("stream", lit(0)), ["stream"], ["file", "offset"]
    )
    frames_with_end = stream.scan(end=running_sum("n_tokens")).to_frame()
    frames_with_end.selectExpr(
        *frames.columns, "end - n_tokens AS start"
    ).write.parquet((target / "manifest").path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the frame manifest of a completed `write_token_shards` run."""
    manifest = Location(spark, folder) / "manifest"
    if not (manifest / "_SUCCESS").exists():
        raise IncompleteOutputError(f"{folder} holds no finished token shards")
    return spark.read.parquet(escape_glob(manifest.path))


def read_token_shards(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return each document's `doc_id`, `start` position in the stream, `n_tokens` and `ids`, including the end id.

    With `as_bytes`, `ids` is a single binary value of little-endian 32-bit integers instead of an array.
    """
    ddl = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    frames = read_manifest(spark, folder).repartitionByRange(
        shuffle_partitions(spark), "start"
    )
    return frames.mapInArrow(
        partial(
            _read_frames, Location(spark, folder).uri(), as_bytes, arrow_schema(ddl)
        ),
        ddl,
    )


def parse_frame(content: bytes) -> tuple[np.ndarray, np.ndarray, PackedBlocks]:
    """Parse a frame into document ids, offsets and packed token ids, allowing random access to a single document."""
    words = np.frombuffer(content, "<i8", len(content) // 8)
    lengths = words[1 : 1 + _NUM_SECTIONS]
    body = words[1 + _NUM_SECTIONS :]
    if (
        not content.startswith(MAGIC)
        or len(lengths) < _NUM_SECTIONS
        or lengths.sum() != len(body)
    ):
        raise ValueError("not a whole frame of token ids")
    doc_ids, offsets, *packed = np.split(body, np.cumsum(lengths)[:-1])
    return doc_ids, offsets, PackedBlocks(*packed)


def _serialize_frame(
    doc_ids: np.ndarray, offsets: np.ndarray, packed: PackedBlocks
) -> bytes:
    words = packed.words.view(np.int64)
    sections = [
        doc_ids,
        offsets,
        words,
        packed.block_offsets,
        packed.escape_places,
        packed.escape_values,
    ]
    return (
        MAGIC
        + np.concatenate([list(map(len, sections)), *sections], dtype="<i8").tobytes()
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Map Hadoop's s3a and s3n schemes to the s3 scheme that PyArrow expects.
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_shard(
    uri: str,
    encoder: WorkerSingleton[LibraryEncoder],
    end_id: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = split_text_batches(batches, limit=LARGE_BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    fs, folder = _resolve_filesystem(uri)
    fs.create_dir(folder)
    file_name = f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.s8b"
    manifest_rows = []
    with fs.open_output_stream(f"{folder}/{file_name}") as shard:
        for batch in chain([first_batch], batches):
            encoded = encoder.get().encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            frame = _serialize_frame(
                batch["doc_id"].drop_null().to_numpy(),
                offsets,
                PackedBlocks.encode(ids),
            )
            manifest_rows.append(
                (
                    file_name,
                    shard.tell(),
                    len(frame),
                    batch["doc_id"][0].as_py(),
                    len(batch),
                    len(ids),
                )
            )
            shard.write(frame)
    yield pa.record_batch(list(zip(*manifest_rows)), schema)


def _read_frames(
    uri: str, as_bytes: bool, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    for frame in (frame for batch in batches for frame in batch.to_pylist()):
        with fs.open_input_file(f"{folder}/{frame['file']}") as shard:
            doc_ids, offsets, packed = parse_frame(
                shard.read_at(frame["length"], frame["offset"])
            )
        ids = packed.decode().astype("<i4")
        doc_tokens = (
            binary_array(ids, 4 * offsets) if as_bytes else list_array(ids, offsets)
        )
        doc_ids = doc_ids.tolist() + [None] * (len(doc_tokens) - len(doc_ids))
        yield pa.record_batch(
            [doc_ids, frame["start"] + offsets[:-1], np.diff(offsets), doc_tokens],
            schema,
        )
