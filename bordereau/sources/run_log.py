"""Persistent run state that lets a job resume after an interruption."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from bordereau.sources.files import Location

logger = logging.getLogger(__name__)


class RunLog:
    """A log of started and finished runs, stored as marker files. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self._folder = Location(spark, f"{output}/_runs")

    @contextmanager
    def run(self, run_id: int | None = None) -> Iterator[int]:
        """Mark a run as started, then as finished if the block succeeds.

        By default, run IDs increment from 1 and a retry reuses the ID of the interrupted run.
        """
        if run_id is None:
            run_id = (self.last_finished() or 0) + 1
        (self._folder / f"begun_{run_id}").touch()
        logger.info("run %d of %s has begun", run_id, self._output)
        yield run_id
        (self._folder / f"finished_{run_id}").touch()
        logger.info("run %d of %s has finished", run_id, self._output)

    def last_finished(self) -> int | None:
        return self._highest("finished")

    def interrupted(self) -> int | None:
        """Return the ID of the latest run if it did not finish, otherwise None."""
        last_started = self._highest("begun")
        return None if last_started == self.last_finished() else last_started

    def _highest(self, state: str) -> int | None:
        return max(
            (int(name.partition("_")[2]) for name in self._folder.names(f"{state}_*")),
            default=None,
        )


def pin_parameters(spark: SparkSession, output: str, **parameters: object) -> None:
    """Record an incremental output's parameters on first use, and raise if a later run changes them.

    For example, data grouped into days or months in one time zone cannot be extended using another.
    """
    parameters_dir = Location(spark, f"{output}/_parameters")
    for name, value in parameters.items():
        marker = f"{name}={quote(str(value), safe='')}"
        existing_markers = parameters_dir.names(f"{name}=*")
        if not existing_markers:
            (parameters_dir / marker).touch()
        elif marker not in existing_markers:
            raise ValueError(
                f"{output} was built with {unquote(existing_markers[0])}; use a new folder for {value}"
            )
