"""Incremental ledger archive, partitioned by posted month.

The high-water mark is the highest archived id, because ids increase in arrival order while lines can arrive
arbitrarily long after their posted time. Each run is identified by its high-water mark and writes to
`posted_month=<yyyy-MM>/run=<id>`, so late-arriving lines are added to their month without rewriting it. A run logs
its id range before writing. If it is interrupted, readers skip its files, and the next run first rewrites the same
range to the same partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from bordereau.functions.dates import DEFAULT_ZONE, format_date
from bordereau.functions.money import total_or_zero
from bordereau.sources.files import escape_glob
from bordereau.sources.mart import Mart
from bordereau.sources.run_log import RunLog, pin_parameters
from bordereau.sources.schemas import MART_SCHEMAS


def ledger_incremental_export(
    mart: Mart, output: str, runs: int = 1, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Archive new ledger lines to `output` and return the archive's monthly totals.

    A large backlog, such as the initial load, can be split into several `runs` over equal id ranges, so that
    an interruption loses at most one run.
    """
    if runs < 1:
        raise ValueError("there must be at least one run")
    pin_parameters(mart.spark, output, tz=tz)
    ledger_df = mart["financial_transaction"]
    run_log = RunLog(mart.spark, output)
    if (interrupted_run_id := run_log.interrupted()) is not None:
        _archive_through(interrupted_run_id, ledger_df, run_log, output, tz)
    min_id, max_id = (
        _filter_unarchived(ledger_df, run_log).agg(F.min("id"), F.max("id")).first()
    )
    if max_id is not None:
        for last_id in sorted(
            {min_id + run * (max_id - min_id) // runs for run in range(1, runs + 1)}
        ):
            _archive_through(last_id, ledger_df, run_log, output, tz)
    return (
        read_ledger_archive(mart.spark, output)
        .groupBy("posted_month")
        .agg(
            count("*").alias("transactions"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            total_or_zero("amount").alias("amount"),
        )
    )


def read_ledger_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the ledger lines from all finished runs. `posted_month` is `unknown` if the posted timestamp is null."""
    schema = (
        StructType(list(MART_SCHEMAS["financial_transaction"]))
        .add("posted_month", "string")
        .add("run", "long")
    )
    high_water_mark = RunLog(spark, archive_path).last_finished()
    paths = [] if high_water_mark is None else [escape_glob(archive_path)]
    return (
        spark.read.schema(schema)
        .parquet(*paths)
        .where(col("run") <= high_water_mark)
        .drop("run")
    )


def _filter_unarchived(ledger_df: DataFrame, run_log: RunLog) -> DataFrame:
    high_water_mark = run_log.last_finished()
    return (
        ledger_df
        if high_water_mark is None
        else ledger_df.where(col("id") > high_water_mark)
    )


def _archive_through(
    last_id: int, ledger_df: DataFrame, run_log: RunLog, archive_path: str, tz: str
) -> None:
    month = coalesce(format_date("posted_timestamp", "yyyy-MM", tz), lit("unknown"))
    batch_df = _filter_unarchived(ledger_df, run_log).where(col("id") <= last_id)
    # Rebalance to avoid small files from each task's late-arriving lines and to split large months.
    rebalanced_df = batch_df.withColumns(
        {"posted_month": month, "run": lit(last_id)}
    ).hint("rebalance", "posted_month")
    writer = rebalanced_df.write.partitionBy("posted_month", "run")
    with run_log.run(last_id):
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            archive_path, mode="overwrite"
        )
