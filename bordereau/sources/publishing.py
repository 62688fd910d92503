"""Write-audit-publish: an output is written and validated in a staging directory before it replaces the previous one.

Staging happens in the hidden `.<name>.versions` directory next to the output. A failed run leaves the previous output
intact. A successful run archives it there as a superseded version, which its owner can restore or delete.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bordereau.sources.files import IncompleteOutputError, Location, escape_glob

logger = logging.getLogger(__name__)

_MARKER = "_PUBLISHED"


class OutputCheckError(RuntimeError):
    """Raised when a staged output fails the job's validation checks and is not published."""


@contextmanager
def publishing(path: str, pattern: str, *inputs: DataFrame) -> Iterator[Location]:
    """Yield a new staging directory and publish it to `path` if the block succeeds.

    `path` must be new, empty, or a previous output whose entries match `pattern`. No input may read from it.
    """
    target = Location(inputs[0].sparkSession, path)
    for df in inputs:
        target.claim_for_output(df, pattern)
    versions_dir = target.hidden_sibling("versions")
    run_id = uuid.uuid4().hex
    staging_dir = versions_dir / f"staging-{run_id}"
    try:
        yield staging_dir
        (staging_dir / _MARKER).touch()
    except Exception:
        staging_dir.remove()
        raise
    if target.count():
        next_version = (
            max(
                (
                    int(name.split("-")[1])
                    for name in versions_dir.names("superseded-*")
                ),
                default=0,
            )
            + 1
        )
        target.rename(
            archive_dir := versions_dir / f"superseded-{next_version:06d}-{run_id}"
        )
        logger.info("the earlier %s is kept as %s", path, archive_dir.path)
    if target.exists():
        # Reuse a pre-created output directory to preserve its permissions. Move the marker files last.
        for name in sorted(staging_dir.names(), key=lambda name: name.startswith("_")):
            (staging_dir / name).rename(target / name)
        staging_dir.remove()
    else:
        staging_dir.rename(target)


def resolve_current_version(spark: SparkSession, path: str) -> Location:
    """Return `path`, or the previous version if a run was interrupted between archiving it and publishing."""
    target = Location(spark, path)
    if not target.exists():
        versions_dir = target.hidden_sibling("versions")
        for name in versions_dir.names("superseded-*")[-1:]:
            if (versions_dir / f"staging-{name.split('-')[2]}").exists():
                return versions_dir / name
    return target


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of an output's superseded versions that are no longer in use, oldest first."""
    versions_dir = Location(spark, path).hidden_sibling("versions")
    current = resolve_current_version(spark, path)
    return [
        version.path
        for name in versions_dir.names("superseded-*")
        if (version := versions_dir / name).path != current.path
    ]


def write_table(df: DataFrame, table_dir: Location) -> DataFrame:
    """Write one Parquet table of a staged output and read it back for validation."""
    df.write.parquet(table_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(table_dir.path))


def read_published(
    spark: SparkSession, path: str, table: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table from a fully published output. Pass `schema` to skip the schema inference job."""
    output_dir = resolve_current_version(spark, path)
    if not (output_dir / _MARKER).exists():
        raise IncompleteOutputError(f"nothing has been published to {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(escape_glob((output_dir / table).path))
