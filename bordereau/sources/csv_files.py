"""Lossless CSV reads and writes, with completion markers to detect partial outputs.

An output is a directory of RFC 4180 files, each with a header. Nulls are written as empty fields and empty
strings as `""`. Whitespace, quotes and line breaks are preserved. A completion marker is written last and records
the file count. Writes are staged (see `publishing`), so a failed rerun leaves the previous output intact.
"""

import logging
import uuid
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bordereau.sources.files import IncompleteOutputError, Location, escape_glob
from bordereau.sources.publishing import resolve_current_version, publishing

logger = logging.getLogger(__name__)

# Multiline CSV files are not splittable, so cap each file at a size that a single task can handle.
MAX_RECORDS_PER_FILE = 1_000_000

_PART_FILE_GLOB = "part-*.csv"
_COLUMN_COUNT_PREFIX = "_COLUMNS."
_DEFAULT_MAX_COLUMNS = 20_480
_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}


def write_csv(df: DataFrame, path: str, label: str = "output") -> None:
    """Write `df` to the directory `path`, replacing any previous output only after the write succeeds.

    `label` is stored in the completion marker so that `is_complete` can later identify the output.
    """
    writer = df.write.options(
        **_DIALECT, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    )
    with publishing(path, _PART_FILE_GLOB, df) as staging_dir:
        writer.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).csv(staging_dir.path)
        (staging_dir / f"{_COLUMN_COUNT_PREFIX}{len(df.columns)}").touch()
        (staging_dir / _completion_marker_name(staging_dir, label)).touch()


def is_complete(spark: SparkSession, path: str, label: str = "*") -> bool:
    """Return whether the output has a completion marker matching its file count and, if given, `label`."""
    output_dir = resolve_current_version(spark, path)
    return output_dir.count(_completion_marker_name(output_dir, label)) > 0


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a completed output exactly as written, failing if a header or record does not match `schema`.

    Duplicate column names get a numeric suffix after the first occurrence, e.g. `policy_id_2`, so that each can be
    selected. The original name is preserved in the column's `heading` metadata.
    """
    path = resolve_current_version(spark, path).path
    # Spark also reads `""` as null unless `nullValue` is set, so use a sentinel that never appears in the data.
    reader = _build_reader(spark, path).options(
        nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    unique_names = _deduplicate_column_names(schema.names)
    if renamed := [
        name for name, original in zip(unique_names, schema.names) if name != original
    ]:
        logger.warning(
            "%s repeats some headings, whose later columns are read as %s",
            path,
            ", ".join(renamed),
        )
    if len({name.lower() for name in schema.names}) == len(schema):
        return reader.schema(schema).csv(escape_glob(path), enforceSchema=False)
    # Columns with duplicate names (ignoring case) can only be read by position.
    positional_fields = [
        StructField(f"_c{i}", field.dataType, metadata={"heading": field.name})
        for i, field in enumerate(schema)
    ]
    return (
        reader.schema(StructType(positional_fields))
        .csv(escape_glob(path))
        .toDF(*unique_names)
    )


def count_records(spark: SparkSession, path: str) -> DataFrame:
    """Return a single-row DataFrame with the `row_count` of a completed output, regardless of its schema."""
    path = resolve_current_version(spark, path).path
    with_headers_df = (
        _build_reader(spark, path)
        .schema("first_cell string")
        .csv(escape_glob(path), header=False)
    )
    return with_headers_df.select(
        (F.count("*") - Location(spark, path).count(_PART_FILE_GLOB)).alias("row_count")
    )


def _build_reader(spark: SparkSession, path: str) -> DataFrameReader:
    if not is_complete(spark, path):
        raise IncompleteOutputError(f"{path} is not a finished CSV output")
    # The parser needs `maxColumns` up front, before it reads the header.
    column_counts = (
        int(name.removeprefix(_COLUMN_COUNT_PREFIX))
        for name in Location(spark, path).names(f"{_COLUMN_COUNT_PREFIX}*")
    )
    reader = spark.read.option(
        "maxColumns", max(column_counts, default=0) + _DEFAULT_MAX_COLUMNS
    )
    # `charToEscapeQuoteEscaping` defaults to NUL, which makes the parser drop NUL characters from quoted values.
    return reader.options(**_DIALECT, multiLine="true", charToEscapeQuoteEscaping='"')


def _deduplicate_column_names(column_names: Sequence[str]) -> list[str]:
    reserved = {column.lower() for column in column_names}
    unique_names = {}
    for name in column_names:
        if name in unique_names:
            name = next(
                f"{name}_{suffix}"
                for suffix in count(2)
                if f"{name}_{suffix}".lower() not in reserved
            )
            reserved.add(name.lower())
        unique_names[name] = None
    return list(unique_names)


def _completion_marker_name(output_dir: Location, label: str) -> str:
    return f"_COMPLETE.{output_dir.count(_PART_FILE_GLOB)}.{label}"
