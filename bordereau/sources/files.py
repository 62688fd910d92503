"""Directory listings and marker files on any file system Spark supports: local, HDFS or object storage."""

from __future__ import annotations

import re
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession


class IncompleteOutputError(RuntimeError):
    """Raised when reading an output whose write did not complete."""


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._handle = self._path_class(self.path)
        self._file_system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hidden_sibling(self, suffix: str) -> Location:
        """Return the sibling path `.<name>.<suffix>`, which readers of the parent directory ignore."""
        parent = Location(self.spark, self._handle.getParent().toString() or ".")
        return parent / f".{self._handle.getName()}.{suffix}"

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme Spark would use."""
        return self._file_system.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._handle)

    def version(self) -> tuple[int, int] | None:
        """Return (modification time, length), or None for an object store directory that reports neither."""
        status = self._file_system.getFileStatus(self._handle)
        fingerprint = status.getModificationTime(), status.getLen()
        return fingerprint if any(fingerprint) else None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob, or an empty list if the directory is missing."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def count(self, pattern: str = "*") -> int:
        """Count the entries matching a glob without fetching their names."""
        return len(self._matches(pattern))

    def touch(self) -> None:
        """Create an empty file. Markers encode their data in the file name, so they cannot be partially written."""
        self._file_system.create(self._handle, True).close()

    def rename(self, target: Location) -> None:
        """Move this file or directory to `target`, which must not exist. Atomic if the file system supports it."""
        self._file_system.mkdirs(target._handle.getParent())
        if target.exists() or not self._file_system.rename(
            self._handle, target._handle
        ):
            raise OSError(f"{self.path} could not be moved to {target.path}")

    def remove(self) -> None:
        """Recursively delete this file or directory. Only use on paths the caller has just created."""
        self._file_system.delete(self._handle, True)

    def check_not_read_by(self, rows: DataFrame) -> None:
        """Raise if `rows` has input files under this directory, which an overwrite would delete before reading."""
        output_uri = urlsplit(self.uri())
        prefix = f"{unquote(output_uri.path).rstrip('/')}/"
        for uri in map(urlsplit, rows.inputFiles()):
            if (uri.scheme, uri.netloc) == (
                output_uri.scheme,
                output_uri.netloc,
            ) and unquote(uri.path).startswith(prefix):
                raise FileExistsError(
                    f"{self.path} holds this job's own input; write to another folder"
                )

    def claim_for_output(self, rows: DataFrame, pattern: str) -> None:
        """Reserve this directory for `rows` if it is new, empty, or a previous output whose entries match `pattern`.

        Spark's overwrite mode clears its target, so a mistyped path must fail before the write. The ownership
        marker is a hidden file next to the directory, so it survives an interrupted write.
        """
        ownership_marker = self.hidden_sibling("output")
        entry_count = self.count()
        expected_count = self.count(f"{{{pattern},_*,.*.crc,.spark-staging-*}}")
        if (
            self.is_file()
            or entry_count != expected_count
            or (entry_count and not ownership_marker.exists())
        ):
            raise FileExistsError(
                f"{self.path} holds something other than an earlier output of this job"
            )
        if entry_count:
            self.check_not_read_by(rows)
        ownership_marker.touch()

    def _matches(self, pattern: str):
        return (
            self._file_system.globStatus(
                self._path_class(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )


def replace_parquet(
    rows: DataFrame, path: str, divided_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet output at `path` with `rows` and return a DataFrame that reads it back.

    If `divided_by` is set, partition by that column and rebalance so that large partitions span multiple tasks.
    """
    Location(rows.sparkSession, path).claim_for_output(
        rows, f"{divided_by}=*" if divided_by else "part-*.parquet"
    )
    writer = (
        rows.hint("rebalance", divided_by).write.partitionBy(divided_by)
        if divided_by
        else rows.write
    )
    writer.option("partitionOverwriteMode", "static").parquet(path, mode="overwrite")
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(escape_glob(path))
        .select(*map(_quote_identifier, rows.columns))
    )


def _quote_identifier(column: str) -> str:
    return f"`{column.replace('`', '``')}`"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
