"""Run independent Spark jobs concurrently, so small jobs can use capacity that large ones leave idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, job: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Run `job` on each item concurrently in the caller's job group, and return the results in input order.

    If a job fails, its exception is raised after all other jobs have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
