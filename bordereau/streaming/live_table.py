"""Upsert a stream into a keyed table.

Bulk loads can backfill any date, so no watermark is safe, and a stateful aggregation without one would keep
every key in executor state indefinitely. The stream is therefore stateless: each micro-batch is aggregated to
one row per key and upserted, and the table holds all state. Its merge rules are order-independent, so the
result is too. Spark may replay a batch after a restart; the table tracks batch IDs, so replays are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bordereau.sources.files import Location, escape_glob
from bordereau.sources.keyed_table import KeyedTable, TableSpec
from bordereau.sources.run_log import pin_parameters

Transform = Callable[[DataFrame], DataFrame]


class LiveTable:
    """A table at `folder/table` that is incrementally updated from `stream`.

    `prepare` transforms a micro-batch into rows matching `layout`. `reject` selects the rows to write to
    `folder/quarantine` and adds a `quarantine_reason`. `present` transforms the stored rows into the result
    at read time. `folder/checkpoint` tracks stream progress; the checkpoint and table are only valid together.
    `parameters` are the settings the stored rows depend on; restarting with different values raises an error.

    Spark does not push column pruning from `foreachBatch` to the source, so select the required columns first.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        layout: TableSpec,
        prepare: Transform,
        reject: Transform | None = None,
        present: Transform = lambda df: df,
        parameters: Mapping[str, object] | None = None,
    ):
        self._stream = stream
        self._folder = folder
        self._layout = layout
        self._prepare = prepare
        self._reject = reject
        self._present = present
        self._parameters = parameters or {}

    @cached_property
    def table(self) -> KeyedTable:
        """The underlying keyed table, exposed for maintenance operations such as `compact`."""
        return KeyedTable(
            self._stream.sparkSession, f"{self._folder}/table", self._layout
        )

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the streaming query, with an optional trigger such as `processingTime="1 minute"`."""
        spark = self._stream.sparkSession
        checkpoint_dir = f"{self._folder}/checkpoint"
        pin_parameters(spark, self._folder, **self._parameters)
        if (
            self.table.last_batch() is not None
            and not Location(spark, f"{checkpoint_dir}/offsets").count()
        ):
            raise self._out_of_step("behind")
        writer = self._stream.writeStream.foreachBatch(self._apply)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=checkpoint_dir)

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self._present(self.table.read())

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows with their rejection reason and batch ID."""
        spark = self._stream.sparkSession
        path = f"{self._folder}/quarantine"
        schema = (
            StructType(list(self._stream.schema))
            .add("quarantine_reason", "string")
            .add("batch", "long")
        )
        return spark.read.schema(schema).parquet(
            *([escape_glob(path)] if Location(spark, path).exists() else [])
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parts = self.table.parts()
        last_batch_id = parts[-1].last if parts else None
        if batch_id == last_batch_id:
            return
        # Spark replays only the last batch and never skips one, so any other ID would lose or duplicate rows.
        expected_batch_id = 0 if last_batch_id is None else last_batch_id + 1
        if batch_id != expected_batch_id:
            raise self._out_of_step(
                "behind" if batch_id < expected_batch_id else "ahead of"
            )
        # The upsert commits the batch, so write quarantined rows first, to a partition that a retry overwrites.
        if self._reject is not None:
            self._reject(batch_df).write.parquet(
                f"{self._folder}/quarantine/batch={batch_id}", mode="overwrite"
            )
        self.table.upsert(batch_id, self._prepare(batch_df), parts)

    def _out_of_step(self, direction: str) -> RuntimeError:
        return RuntimeError(
            f"the checkpoint in {self._folder} is {direction} its table; start in a new folder"
        )
