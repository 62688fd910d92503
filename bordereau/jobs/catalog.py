"""Publish a snapshot of the mart to the Spark catalog, with a layout optimized for repeated reporting.

The field tables are the widest in the mart, and every coverage report groups them by segment. Bucketing on that key
shuffles them once here instead of once per report. The ledger, invoices and payments are all bucketed by invoice, so
a period's invoices can be joined to their lines without shuffling the entire ledger. The other tables have several
join keys, some of them skewed, so they stay unbucketed to let Spark split their partitions.
"""

import json
import logging
import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit

from bordereau.jobs.concurrency import run_concurrently
from bordereau.operators.joins import HotKeys
from bordereau.sources.layout import LEDGER_TABLE, apply_storage_layout, parquet_options
from bordereau.sources.mart import HOT_INVOICES, Mart
from bordereau.sources.schemas import LEVELS, MART_SCHEMAS, TABLE_SCHEMAS

logger = logging.getLogger(__name__)

BUCKET_KEYS = {
    **{
        f"{level}_characteristics_fields": f"{level}_characteristics_locator"
        for level in LEVELS
    },
    LEDGER_TABLE: "invoice_locator",
    "invoice": "locator",
    "invoice_payment": "invoice_locator",
}


def publish_catalog(
    mart: Mart, namespace: str, buckets: int, with_reserves: bool = False
) -> DataFrame:
    """Copy all 19 tables unchanged into a new `namespace` and return their row counts.

    Open the copy with `read_catalog`. Choose `buckets` so that each ledger bucket holds about 200 MB. Nothing is
    overwritten, so use a new namespace for each snapshot and each retry. `with_reserves` also publishes the case
    reserve log.
    """
    if not re.fullmatch(r"\w+(\.\w+)*", namespace):
        raise ValueError(f"{namespace!r} is not a plain namespace")
    if buckets < 1:
        raise ValueError("there must be at least one bucket")
    spark = mart.spark
    tables = TABLE_SCHEMAS if with_reserves else MART_SCHEMAS
    validated_dfs = dict(zip(tables, run_concurrently(spark, mart.__getitem__, tables)))
    spark.sql(f"CREATE NAMESPACE {namespace}")

    def publish_table(table: str) -> DataFrame:
        df = validated_dfs[table]
        full_name = f"{namespace}.{table}"
        if table == LEDGER_TABLE:
            _publish_ledger(df, full_name, buckets)
        elif bucket_key := BUCKET_KEYS.get(table):
            # Without this shuffle every task would write a file into every bucket.
            writer = df.hint("rebalance", buckets, bucket_key).write.bucketBy(
                buckets, bucket_key
            )
            writer.saveAsTable(full_name, format="parquet", **parquet_options(table))
        else:
            apply_storage_layout(table, df).write.saveAsTable(
                full_name, format="parquet", **parquet_options(table)
            )
        logger.info("published %s", full_name)
        return spark.table(full_name).select(
            lit(table).alias("table_name"), count("*").alias("row_count")
        )

    return reduce(DataFrame.union, run_concurrently(spark, publish_table, tables))


def _publish_ledger(df: DataFrame, full_name: str, buckets: int) -> None:
    """Write the ledger sorted by posted time within each bucket, and store its hot invoices in a table property.

    Hot-invoice and unbilled lines go to separate files, which are written in parallel and can be skipped by joins.
    """
    key = BUCKET_KEYS[LEDGER_TABLE]
    hot_invoices = [
        invoice
        for invoice in HotKeys.find(df, [key], "id").values[key]
        if invoice is not None
    ]
    is_null_or_hot = isnull(key) | col(key).isin(hot_invoices)
    for subset_df in (
        df.where(~is_null_or_hot).hint("rebalance", buckets, key),
        df.where(is_null_or_hot).hint("rebalance"),
    ):
        writer = subset_df.write.bucketBy(buckets, key).sortBy("posted_timestamp")
        writer.saveAsTable(
            full_name, format="parquet", mode="append", **parquet_options(LEDGER_TABLE)
        )
    escaped_json = json.dumps(hot_invoices).replace("\\", "\\\\").replace("'", "\\'")
    df.sparkSession.sql(
        f"ALTER TABLE {full_name} SET TBLPROPERTIES ('{HOT_INVOICES}' = '{escaped_json}')"
    )
