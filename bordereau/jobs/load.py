"""Loads an extract into the mart's flat tables, quarantining rows with a null foreign key or an inverted period.

A single pass writes and counts all rows of a table, with the rejected rows in a separate partition. Only that
partition is read again, to write it to the quarantine with a reason for each row.
"""

import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, concat_ws, count, count_if, when

from bordereau.jobs.concurrency import run_concurrently
from bordereau.session import CONCURRENT_WRITER_SETTINGS, default_settings
from bordereau.sources.files import Location, escape_glob, replace_parquet
from bordereau.sources.layout import (
    LEDGER_TABLE,
    POSTED_MONTH,
    apply_storage_layout,
    month_partition,
    parquet_options,
)
from bordereau.sources.mart import Mart
from bordereau.sources.run_log import RunLog
from bordereau.sources.schemas import TABLE_SCHEMAS

logger = logging.getLogger(__name__)

# The tables to load, largest first, each mapped to the required foreign key that references its parent.
PARENT_LINKS = {
    "financial_transaction": "policy_locator",
    "policy_characteristics_fields": "policy_characteristics_locator",
    "exposure_characteristics_fields": "exposure_characteristics_locator",
    "peril_characteristics_fields": "peril_characteristics_locator",
    "peril_characteristics": "policy_locator",
    "invoice": "policy_locator",
    "invoice_payment": "invoice_locator",
    "exposure_characteristics": "exposure_locator",
    "policy_characteristics": "policy_locator",
    "peril": "exposure_locator",
    "policy_modification": "policy_locator",
    "exposure": "policy_locator",
    "claim_version": "claim_locator",
    "policy": "policyholder_locator",
    "claim_payable": "sub_claim_locator",
    "sub_claim": "policy_locator",
    "claim": "policy_locator",
    "grace_period": "policy_locator",
}

_VERDICT = "_verdict"
_USABLE = "usable"
_REJECTED = "rejected"


def mart_load(
    mart: Mart,
    output: str,
    with_policyholders: bool = False,
    with_reserves: bool = False,
) -> DataFrame:
    """Writes each table to `output/<table>` and returns how many rows were read, loaded and quarantined.

    A row whose parent key is null, or whose period ends before it starts, goes to `output/quarantine/<table>`
    with a `quarantine_reason`. All other rows load unchanged, including duplicates and dangling foreign keys.
    Every schema is validated before anything is overwritten, and `read_tables` rejects the folder until a load
    has finished. The policyholder and case reserve tables usually come from other systems, so they are copied
    only on request.

    The ledger is partitioned by month, segments are clustered by period, and locators get Bloom filters, so that
    reports on the loaded mart can skip most of the data.
    """
    spark = mart.spark
    optional_tables = {
        "policyholder": with_policyholders,
        "reserve_version": with_reserves,
    }
    tables = [
        *PARENT_LINKS,
        *(table for table, enabled in optional_tables.items() if enabled),
    ]
    run_concurrently(
        spark,
        lambda table: Location(spark, f"{output}/{table}").check_not_read_by(
            mart[table]
        ),
        tables,
    )
    with RunLog(spark, output).run():
        # The ledger is already sorted by its many partitions, and the concurrent writer setting would sort it again.
        counts = [_load_table(LEDGER_TABLE, mart[LEDGER_TABLE], output)]
        with default_settings(spark, CONCURRENT_WRITER_SETTINGS):
            other_tables = (table for table in tables if table != LEDGER_TABLE)
            counts += run_concurrently(
                spark,
                lambda table: _load_table(table, mart[table], output),
                other_tables,
            )
    return spark.createDataFrame(pa.Table.from_pylist(counts))


def _load_table(table: str, df: DataFrame, output: str) -> dict:
    """Writes a table and its quarantine, and returns the row counts observed during the writes."""
    rows_read, rows_loaded, rejected_dir = _write_table_and_quarantine(
        table, df, output
    )
    reader = df.sparkSession.read.schema(df.schema)
    observation = Observation()
    # Overwrite the quarantine even if nothing was rejected, to clear rows from earlier runs.
    rejected_df = (
        df.limit(0)
        if rows_read == rows_loaded
        else reader.parquet(escape_glob(rejected_dir.path))
    )
    quarantine_df = rejected_df.withColumn(
        "quarantine_reason", _quarantine_reason(table)
    )
    replace_parquet(
        quarantine_df.observe(observation, count("*").alias("rows")),
        f"{output}/quarantine/{table}",
    )
    rejected_dir.remove()
    logger.info(
        "%s: %d rows loaded, %d quarantined",
        table,
        rows_loaded,
        observation.get["rows"],
    )
    return {
        "table_name": table,
        "rows_read": rows_read,
        "rows_loaded": rows_loaded,
        "rows_quarantined": observation.get["rows"],
    }


def _write_table_and_quarantine(
    table: str, df: DataFrame, output: str
) -> tuple[int, int, Location]:
    """Writes a table and returns the counts of rows read and loaded, and the location of the rejected partition."""
    table_dir = Location(df.sparkSession, f"{output}/{table}")
    observation = Observation()
    table_dir.claim_for_output(df, f"part-*.parquet,{POSTED_MONTH}=*")
    # Drop the stale reason from rows that are being reloaded from a quarantine.
    df = df.drop("quarantine_reason")
    is_valid = _quarantine_reason(table) == ""
    if table == LEDGER_TABLE:
        partition_column = POSTED_MONTH
        output_df = apply_storage_layout(
            table,
            df,
            when(is_valid, month_partition("posted_timestamp")).otherwise(_REJECTED),
        )
    else:
        partition_column = _VERDICT
        output_df = apply_storage_layout(table, df).withColumn(
            _VERDICT, when(is_valid, _USABLE).otherwise(_REJECTED)
        )
    metrics = count("*").alias("read"), count_if(
        col(partition_column) == _REJECTED
    ).alias("rejected")
    writer = output_df.observe(observation, *metrics).write.options(
        **parquet_options(table), partitionOverwriteMode="static"
    )
    writer.parquet(table_dir.path, mode="overwrite", partitionBy=partition_column)

    rows_read = observation.get["read"]
    rows_loaded = observation.get["read"] - observation.get["rejected"]
    if not rows_loaded:
        # No data files were written, so write an empty one for readers to infer the schema from.
        df.limit(0).write.parquet(table_dir.path, mode="append")
    elif table != LEDGER_TABLE:
        valid_dir = table_dir / f"{_VERDICT}={_USABLE}"
        for name in valid_dir.names("part-*"):
            (valid_dir / name).rename(table_dir / name)
        valid_dir.remove()
    return rows_read, rows_loaded, table_dir / f"{partition_column}={_REJECTED}"


def _quarantine_reason(table: str) -> Column:
    """Returns a column that lists a row's validation errors, or an empty string if the row is valid."""
    errors = []
    if table in PARENT_LINKS:
        errors.append(
            when(col(PARENT_LINKS[table]).isNull(), f"{PARENT_LINKS[table]} is null")
        )
    for prefix in ("", "policy_"):
        start = f"{prefix}start_timestamp"
        end = f"{prefix}end_timestamp"
        if start in TABLE_SCHEMAS[table].names:
            errors.append(when(col(end) < col(start), f"{end} precedes {start}"))
    return concat_ws("; ", *errors)
