"""Inspect executed plans through the Spark event log, for jobs that run their queries internally."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support.compare import settings


@contextmanager
def logged_plans(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the final physical plan of each query run in the block."""
    folder.mkdir()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    plans = []
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        # Spark truncates long paths in plan metadata by default.
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            yield plans
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "log").open() as log_file:
        plan_events = [
            event for event in map(json.loads, log_file) if "sparkPlanInfo" in event
        ]
    plans += {
        event["executionId"]: event["sparkPlanInfo"] for event in plan_events
    }.values()


def iter_operators(plan: dict) -> Iterator[dict]:
    """Yield the executed operators, skipping the children of reused exchanges."""
    yield plan
    for child in [] if plan["nodeName"] == "ReusedExchange" else plan["children"]:
        yield from iter_operators(child)


def last_stage_operators(plan: dict) -> Iterator[str]:
    """Yield the names of the operators in the final stage, including the exchanges it reads from."""
    yield plan["nodeName"]
    for child in [] if "Exchange" in plan["nodeName"] else plan["children"]:
        yield from last_stage_operators(child)


def count_scans(plans: list[dict], path_suffix: str) -> int:
    """Count the scans in `plans` that read a file or directory whose path ends with `path_suffix`."""
    return sum(
        node["metadata"].get("Location", "").endswith(f"{path_suffix}]")
        for plan in plans
        for node in iter_operators(plan)
    )
