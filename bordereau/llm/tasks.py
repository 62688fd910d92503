"""Run Python functions over a text column in Arrow batches sized by bytes rather than row count."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bordereau.functions.columns import as_column
from bordereau.llm.arrays import chunk_ranges

# Intermediate arrays use about 30 times the batch size in memory. A text over this limit gets its own batch.
BATCH_BYTES = 1 << 20
# For steps that benefit from redundancy between texts in the same batch.
LARGE_BATCH_BYTES = 3 << 20


class WorkerSingleton[T]:
    """Broadcasts `arguments` and lazily evaluates `factory(*arguments)` once per Python worker."""

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        # Workers cache a broadcast value across tasks and evict it once tasks stop using it.
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def sanitize_text(text: Column | str) -> Column:
    """Normalize text for all operators, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that Spark expects."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def sparse_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a batch with nulls in any omitted columns, for passes that store several record types in one schema."""
    return pa.record_batch(
        dict.fromkeys(schema.names, pa.nulls(max(map(len, columns.values()))))
        | columns,
        schema,
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches, each with at most roughly `limit` bytes in `column`."""
    for batch in filter(len, batches):
        for start, stop in chunk_ranges(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[start:stop]


def apply_text_udf(
    batch_fn: Callable[[pa.Array], Mapping], ddl: str, text: Column | str
) -> Column:
    """Apply `batch_fn` to batches of `sanitize_text` output, returning one struct with schema `ddl` per row."""
    schema = arrow_schema(ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[start:stop]
            for start, stop in chunk_ranges(
                pc.binary_length(texts).to_numpy(), BATCH_BYTES
            )
        )
        return pa.concat_arrays(
            [
                pa.record_batch(dict(batch_fn(chunk)), schema).to_struct_array()
                for chunk in chunks
            ]
        )

    return process_texts(sanitize_text(text))
