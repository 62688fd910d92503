"""Splits an extract into live and archive copies. Policies past retention are archived with all their dependent rows.

The split cascades from policies to child tables. Each table is joined once, to the keys of its archived parents, and a
single pass writes both copies. A task holds its partition of those keys in memory and streams the rows to the output.
"""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    xxhash64,
)

from bordereau.jobs.concurrency import run_concurrently
from bordereau.operators.joins import balanced_lookup
from bordereau.session import (
    SHUFFLED_HASH_JOIN_SETTINGS,
    CONCURRENT_WRITER_SETTINGS,
    default_settings,
)
from bordereau.sources.extract import read_extract_table
from bordereau.sources.files import Location, escape_glob
from bordereau.sources.publishing import (
    OutputCheckError,
    publishing,
    read_published,
    write_table,
)
from bordereau.sources.schemas import EXTRACT_SCHEMAS
from bordereau.sources.scratch import materialize, temporary_tables

logger = logging.getLogger(__name__)

LIVE = "live"
ARCHIVE = "archive"
HELD = "held_policies"

# Maps each table to the columns that reference its parent. Every step depends only on earlier steps.
_CASCADE_STEPS = (
    {"insurance_policy": ["locator"]},
    {
        "financial_transaction": ["policy_locator"],
        "peril_characteristics": ["policy_locator"],
        "invoice": ["policy_locator"],
        "policy_modification": ["policy_locator"],
        "claim": ["policy_locator"],
        "exposure_peril": ["owner_locator", "entity"],
    },
    {
        "policy_exposure_characteristics": ["owner_locator", "entity"],
        "invoice_payment": ["invoice_locator"],
        "claim_version": ["claim_locator"],
        "claim_payable": ["sub_claim_locator"],
        "reserve_version": ["reserve_id"],
    },
    {"characteristics_fields": ["characteristics_locator", "entity"]},
)
_JOIN_KEYS = {
    table: join_keys for step in _CASCADE_STEPS for table, join_keys in step.items()
}


def mart_retention_archive(
    spark: SparkSession, extract: str, cutoff: int, output: str
) -> DataFrame:
    """Publishes `output/live` and `output/archive`, and returns the read, live and archived row counts per table.

    A policy has expired if it was cancelled or ended before `cutoff`. It is archived unless it is on hold for an unpaid
    invoice, or for a claim whose latest status is not closed or denied. `output/held_policies` lists the held policies
    with their `reason`. Any other row is archived if it has parents and all of them are archived. Rows are copied
    unchanged, so both folders can be opened with `read_extract`, and the source `extract` is not modified.

    The previous output is replaced as a whole, and only after validating that every row is in exactly one copy.
    """
    tables = dict(
        zip(
            _JOIN_KEYS,
            run_concurrently(
                spark, partial(read_extract_table, spark, extract), _JOIN_KEYS
            ),
        )
    )
    with publishing(
        output, f"{LIVE},{ARCHIVE},{HELD}", tables["insurance_policy"]
    ) as staging_dir:
        is_expired = least("cancellation_timestamp", "policy_end_timestamp") < cutoff
        expired_policies = (
            tables["insurance_policy"]
            .where(is_expired)
            .selectExpr("locator AS policy_locator")
        )
        # Without these settings a task sorts its rows twice: by parent key for the join, then by partition for the write.
        with default_settings(
            spark, SHUFFLED_HASH_JOIN_SETTINGS | CONCURRENT_WRITER_SETTINGS
        ):
            held_policies = write_table(
                expired_policies.join(_find_retention_holds(tables), "policy_locator"),
                staging_dir / HELD,
            )
            split = _StagedSplit(
                tables,
                expired_policies.join(held_policies, "policy_locator", "left_anti"),
                staging_dir,
            )
            for step in _CASCADE_STEPS:
                run_concurrently(spark, split.write, step)
        rows_read = dict(zip(tables, run_concurrently(spark, split.check, tables)))

    def count_rows(table: str) -> DataFrame:
        schema = tables[table].schema
        live_df, archived_df = (
            read_published(spark, output, f"{tier}/{table}.parquet", schema)
            for tier in (LIVE, ARCHIVE)
        )
        combined_df = live_df.selectExpr("true AS is_live").union(
            archived_df.selectExpr("false")
        )
        count_exprs = (
            "count_if(is_live) AS rows_live",
            "count_if(NOT is_live) AS rows_archived",
        )
        return combined_df.selectExpr(
            f"'{table}' AS table_name",
            f"{rows_read[table]}L AS rows_read",
            *count_exprs,
        )

    return reduce(DataFrame.union, run_concurrently(spark, count_rows, tables))


def _find_retention_holds(tables: dict[str, DataFrame]) -> DataFrame:
    """Returns each policy that has an unpaid invoice or an open claim, with the `reason` for the hold."""
    # Aggregate a boolean flag, because keeping the latest status as a string would force a sort-based aggregation.
    is_settled = max_by(col("claim_status").isin("closed", "denied"), "id").alias(
        "is_settled"
    )
    statuses = tables["claim_version"].groupBy("claim_locator").agg(is_settled)
    claims = tables["claim"].selectExpr("locator AS claim_locator", "policy_locator")
    open_claims = claims.join(statuses, "claim_locator", "left").where(
        "is_settled IS NOT true"
    )
    unpaid_invoices = (
        tables["invoice"]
        .where("status = 'unpaid'")
        .selectExpr("policy_locator", "'unpaid invoice' AS reason")
    )
    holds = unpaid_invoices.union(
        open_claims.selectExpr("policy_locator", "'open claim'")
    )
    return holds.groupBy("policy_locator").agg(
        expr("array_join(sort_array(collect_set(reason)), '; ') AS reason")
    )


class _StagedSplit:
    """Writes and validates the live and archive copies of `tables` in `staging_dir`."""

    def __init__(
        self,
        tables: dict[str, DataFrame],
        policies_to_archive: DataFrame,
        staging_dir: Location,
    ):
        self._tables = tables
        self._leaving = policies_to_archive
        self._stage = staging_dir

    def write(self, table: str) -> None:
        df = self._tables[table]
        join_keys = _JOIN_KEYS[table]
        temp_dir = self._stage / f"both-{table}"
        salt_column = next(
            name
            for name in ("locator", "id", "posted_timestamp")
            if name in EXTRACT_SCHEMAS[table].names
        )
        with temporary_tables():
            parent_keys = (
                self._archived_parents(table)
                .toDF(*join_keys)
                .withColumn("_copy", lit(ARCHIVE))
            )
            tagged_df = balanced_lookup(
                df, parent_keys, join_keys, salt_column, "left"
            ).fillna(LIVE, "_copy")
            tagged_df.write.partitionBy("_copy").parquet(temp_dir.path)
        for tier in (LIVE, ARCHIVE):
            if (partition_dir := temp_dir / f"_copy={tier}").exists():
                partition_dir.rename(self._folder(tier, table))
            else:
                df.limit(0).write.parquet(self._folder(tier, table).path)
        temp_dir.remove()

    def check(self, table: str) -> int:
        """Validates the combined row count and checksum of both copies against the source, and returns the count."""
        source_df = self._tables[table]
        written_df = self._copy(LIVE, table).union(self._copy(ARCHIVE, table))
        metrics = count("*"), F.sum(
            xxhash64(*EXTRACT_SCHEMAS[table].names).cast("decimal(28,0)")
        )
        expected, actual = (
            source_df.agg(*metrics).union(written_df.agg(*metrics)).collect()
        )
        if expected != actual:
            raise OutputCheckError(
                f"the {actual[0]} rows in the copies of {table} are not the {expected[0]} read"
            )
        logger.info("%s: each of %d rows is in one copy", table, expected[0])
        return expected[0]

    def _archived_parents(self, table: str) -> DataFrame:
        """Returns the distinct values of the table's join key that reference only archived rows."""
        match table:
            case "insurance_policy":
                return self._leaving
            case "exposure_peril":
                policies = self._archived("insurance_policy")
                exposures = self._tables[table].where("entity = 'exposure'")
                archived_exposures = balanced_lookup(
                    exposures,
                    policies.toDF("owner_locator"),
                    "owner_locator",
                    "locator",
                )
                return _get_parent_keys_by_entity(
                    exposure=policies, peril=archived_exposures.select("locator")
                )
            case "policy_exposure_characteristics":
                exposures = self._archived("exposure_peril", "exposure")
                return _get_parent_keys_by_entity(
                    policy=self._archived("insurance_policy"), exposure=exposures
                )
            case "characteristics_fields":
                policy_exposure_keys = self._copy(
                    ARCHIVE, "policy_exposure_characteristics"
                ).select("locator", "entity")
                return policy_exposure_keys.union(
                    _get_parent_keys_by_entity(
                        peril=self._archived("peril_characteristics")
                    )
                )
            case "invoice_payment":
                return self._archived("invoice")
            case "claim_version":
                return self._archived("claim")
            case "claim_payable":
                return self._listed_only_in_archive(col("sub_claims.locator"))
            case "reserve_version":
                reserve_ids = concat(
                    "sub_claims.loss_reserve_id", "sub_claims.expense_reserve_id"
                )
                return self._listed_only_in_archive(reserve_ids)
        return self._archived("insurance_policy")

    def _archived(self, table: str, entity: str | None = None) -> DataFrame:
        df = self._copy(ARCHIVE, table)
        return (df.where(col("entity") == entity) if entity else df).select("locator")

    def _listed_only_in_archive(self, ids: Column) -> DataFrame:
        """Returns the `ids` referenced only by archived claims, as several claims may share a sub-claim or reserve."""
        archived_df, live_df = (
            self._copy(tier, "claim").select(
                explode(ids).alias("entry"), lit(tier == LIVE).alias("is_live")
            )
            for tier in (ARCHIVE, LIVE)
        )
        referenced_ids = (
            archived_df.union(live_df)
            .groupBy("entry")
            .agg(bool_or("is_live").alias("is_live"))
        )
        # Materialize for accurate size statistics. Otherwise Spark estimates from the IDs of all claims, however few remain.
        return materialize(
            referenced_ids.where("entry IS NOT NULL AND NOT is_live").select("entry"),
            "archived-entries",
        )

    def _copy(self, tier: str, table: str) -> DataFrame:
        reader = self._stage.spark.read.schema(self._tables[table].schema)
        return reader.parquet(escape_glob(self._folder(tier, table).path))

    def _folder(self, tier: str, table: str) -> Location:
        return self._stage / tier / f"{table}.parquet"


def _get_parent_keys_by_entity(**parent_keys: DataFrame) -> DataFrame:
    """Unions the parent locators, tagging each with the entity type of its child rows."""
    return reduce(
        DataFrame.union,
        (
            keys.withColumn("entity", lit(entity))
            for entity, keys in parent_keys.items()
        ),
    )
