"""Intermediate tables in the folder that the cluster shares, `spark.checkpoint.dir`.

A written table outlives the loss of any executor, cuts the lineage of an iterative job and tells the
planner its true size. A returned DataFrame may still read from such a table, so it stays, like Spark's own
checkpoints, unless it was made inside `temporary_tables()`.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from bordereau.sources.files import Location, escape_glob

_temporary_tables: ContextVar[list[Location] | None] = ContextVar(
    "temporary_tables", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bordereau-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this Spark application's subdirectory of the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/bordereau-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the block. Consume any results before exiting."""
    locations: list[Location] = []
    token = _temporary_tables.set(locations)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for location in locations:
            location.remove()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute `rows` once, write them to Parquet and return a DataFrame that reads them back."""
    path = new_scratch_path(rows.sparkSession, purpose)
    if (locations := _temporary_tables.get()) is not None:
        locations.append(Location(rows.sparkSession, path))
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize_with_metrics(
    rows: DataFrame, purpose: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return the global `aggregates`, computed in the same pass."""
    observation = Observation()
    df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        purpose,
    )
    return df, observation.get
