"""Exactly-once upserts into a Parquet table with one row per key.

Locators are random, so even a small batch touches every file of a large table, and copy-on-write would rewrite
the whole table for each batch. Instead, each batch is written as a separate part, and parts are compacted by key
once the newer ones are comparable in size to the older ones. The few remaining parts are merged on read. Each
row is rewritten a logarithmic number of times overall.

A part is committed once its marker exists and is immutable from then on. A crash at any point therefore
leaves the batch either fully applied or not applied at all.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bordereau.sources.files import Location, escape_glob

logger = logging.getLogger(__name__)

_PARTS_PER_MERGE = 4


@dataclass(frozen=True)
class TableSpec:
    """A table's key columns (name -> type) and value columns (name -> (type, merge rule)).

    A merge rule is a SQL aggregate over the rows of one key, such as `sum(amount)` or `max_by(status, version)`.
    It must be commutative and associative, since rows may be merged in any order and in multiple stages.
    """

    keys: Mapping[str, str]
    values: Mapping[str, tuple[str, str]]

    @property
    def schema(self) -> str:
        types = {
            **self.keys,
            **{name: column_type for name, (column_type, _) in self.values.items()},
        }
        return ", ".join(f"{name} {column_type}" for name, column_type in types.items())

    def merge(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key. Map-side partial aggregation prevents skew from hot keys."""
        agg_exprs = (
            f"CAST({rule} AS {column_type}) AS {name}"
            for name, (column_type, rule) in self.values.items()
        )
        return df.groupBy(*self.keys).agg(*map(expr, agg_exprs))


@dataclass(frozen=True)
class Part:
    """A table part holding the merged rows of batch IDs `first` through `last`."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches_{self.first}_{self.last}"


def _get_active_parts(parts: Sequence[Part]) -> list[Part]:
    """Return the parts whose batch range is not covered by another part, oldest first."""
    active_parts: list[Part] = []
    for part in sorted(parts, key=lambda part: (part.first, -part.last)):
        if not active_parts or part.last > active_parts[-1].last:
            active_parts.append(part)
    return active_parts


class KeyedTable:
    """A merge-on-read table at `path` that accepts numbered batches from one writer at a time.

    Parts superseded by compaction are retained for in-flight readers. Those written by this instance are
    deleted by the first upsert after `retention_seconds`; use `superseded` to list those from earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        retention_seconds: float = 6 * 3600,
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._markers = self._folder / "_committed"
        self._layout = spec
        self._retention_seconds = retention_seconds
        self._own_parts: set[Part] = set()
        self._superseded_at: dict[Part, float] = {}

    def last_batch(self) -> int | None:
        """Return the last committed batch ID, or None for a new table."""
        return max((part.last for part in self._committed()), default=None)

    def has_seen(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and last_batch_id >= batch_id

    def upsert(
        self, batch_id: int, df: DataFrame, parts: Sequence[Part] | None = None
    ) -> None:
        """Insert new keys and update existing ones using the merge rules. Replayed or stale batches are ignored.

        Commit markers are listed once; pass freshly listed `parts` to skip the listing.
        """
        parts = self.parts() if parts is None else parts
        if parts and parts[-1].last >= batch_id:
            return
        self._commit(Part(batch_id, batch_id), self._layout.merge(df))
        self._merge(self._due_for_merging([*parts, Part(batch_id, batch_id)]))
        self._remove_expired()

    def read(self) -> DataFrame:
        """Return the current snapshot of the table, with one row per key."""
        return self._read(self.parts())

    def compact(self) -> None:
        """Compact all parts into one so that reads need no shuffle."""
        self._merge(self.parts())

    def superseded(self, with_markers: bool = False) -> list[str]:
        """List superseded part directories, and optionally their markers, for a retention job to delete."""
        committed_parts = self._committed()
        roots = [self._folder, self._markers] if with_markers else [self._folder]
        active_parts = _get_active_parts(committed_parts)
        locations = (
            root / part.name
            for root in roots
            for part in committed_parts
            if part not in active_parts
        )
        return [location.path for location in locations if location.exists()]

    def parts(self) -> list[Part]:
        """Return the active parts, oldest first."""
        return _get_active_parts(self._committed())

    def _committed(self) -> list[Part]:
        return [
            Part(*map(int, name.split("_")[1:]))
            for name in self._markers.names("batches_*")
        ]

    def _due_for_merging(self, parts: Sequence[Part]) -> list[Part]:
        """Select the newest parts for compaction, or none if fewer than `_PARTS_PER_MERGE` qualify.

        Selection stops before the first part that is more than twice the combined size of all newer parts.
        """
        candidates, total_size = [], 0
        for part in reversed(parts):
            part_size = (self._folder / part.name).size()
            if candidates and part_size > 2 * total_size:
                break
            candidates = [part, *candidates]
            total_size = total_size + part_size
        return candidates if len(candidates) >= _PARTS_PER_MERGE else []

    def _read(self, parts: Sequence[Part]) -> DataFrame:
        paths = (escape_glob(f"{self._folder.path}/{part.name}") for part in parts)
        df = self._spark.read.schema(self._layout.schema).parquet(*paths)
        return self._layout.merge(df) if len(parts) > 1 else df

    def _merge(self, parts: Sequence[Part]) -> None:
        if len(parts) > 1:
            self._commit(Part(parts[0].first, parts[-1].last), self._read(parts))
            self._superseded_at.update(
                {part: time.monotonic() for part in parts if part in self._own_parts}
            )

    def _commit(self, part: Part, df: DataFrame) -> None:
        # Overwriting is safe: without a commit marker, any existing files are left over from a failed attempt.
        df.write.parquet(f"{self._folder.path}/{part.name}", mode="overwrite")
        (self._markers / part.name).touch()
        self._own_parts.add(part)
        logger.info("committed %s in %s", part.name, self._folder.path)

    def _remove_expired(self) -> None:
        for part, superseded_at in list(self._superseded_at.items()):
            if time.monotonic() - superseded_at >= self._retention_seconds:
                (self._markers / part.name).remove()
                (self._folder / part.name).remove()
                self._own_parts.remove(part)
                del self._superseded_at[part]
