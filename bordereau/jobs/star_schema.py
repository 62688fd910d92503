"""Publishes the ledger as a star schema for dashboards, linking each line to the policy version in effect at the time."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, when

from bordereau.functions.money import TOTAL, or_zero, total_or_zero
from bordereau.functions.text import category
from bordereau.functions.validity import is_issued, is_current
from bordereau.operators.intervals import resolve_overlaps, with_period_start
from bordereau.operators.joins import balanced_lookup
from bordereau.plans.books import BOOK_KEYS, policy_books
from bordereau.sources.mart import Mart
from bordereau.sources.publishing import (
    OutputCheckError,
    publishing,
    read_published,
    write_table,
)
from bordereau.sources.schemas import TABLE_SCHEMAS
from bordereau.sources.scratch import temporary_tables

logger = logging.getLogger(__name__)

DIMENSION = "policy_versions"
FACTS = "ledger_facts"
RATING_FIELDS = ("channel", "territory", "credit_tier")
UNKNOWN_VERSION = "unknown"

_VERSION_KEY = f"coalesce(concat(policy_locator, '@', valid_from), '{UNKNOWN_VERSION}') AS version_key"


def ledger_star_schema(mart: Mart, output: str) -> DataFrame:
    """Publishes `output/policy_versions` and `output/ledger_facts`, and returns each version with its ledger totals.

    A version is a maximal contiguous period in which a policy's channel, territory and credit tier are unchanged. These
    come from its current segments with issued cover; where segments overlap, the latest start takes precedence. A line
    maps to the version in effect at its start time, or at its posted time if it has no start. Unmatched lines map to
    the single unknown version. `version_key` is derived from the policy and `valid_from`, so it is stable across reruns.

    Both tables are replaced together, and only after the facts reconcile with the ledger.
    """
    ledger = mart["financial_transaction"].select(
        TABLE_SCHEMAS["financial_transaction"].names
    )
    with publishing(
        output, f"{DIMENSION},{FACTS}", ledger
    ) as staging_dir, temporary_tables():
        unknown_version = mart.spark.range(1, numPartitions=1).select(
            lit(UNKNOWN_VERSION).alias("version_key")
        )
        versions = write_table(
            policy_versions(mart).unionByName(
                unknown_version, allowMissingColumns=True
            ),
            staging_dir / DIMENSION,
        )
        lines = ledger.withColumn(
            "applies_at", coalesce("start_timestamp", "posted_timestamp")
        )
        versioned_lines = with_period_start(
            lines, versions, "policy_locator", "applies_at", identity="id"
        )
        facts = write_table(
            versioned_lines.selectExpr(_VERSION_KEY, *ledger.columns),
            staging_dir / FACTS,
        )
        _reconcile_with_ledger(ledger, versions, facts)
    versions, facts = (
        read_published(mart.spark, output, table) for table in (DIMENSION, FACTS)
    )
    version_totals = versions.join(
        _aggregate_by_version(facts), "version_key", "left"
    ).drop("version_key")
    return version_totals.withColumns(
        {
            "transactions": or_zero("transactions"),
            "amount": or_zero("amount").cast(TOTAL),
        }
    )


def policy_versions(mart: Mart) -> DataFrame:
    """Returns the history of each policy's `RATING_FIELDS` as an SCD Type 2 dimension, with one row per version."""
    segment_key = "policy_characteristics_locator"
    latest_values = (
        category(
            max_by("field_value", when(col("field_name") == name, col("id")))
        ).alias(name)
        for name in RATING_FIELDS
    )
    fields = mart["policy_characteristics_fields"].where(
        col("field_name").isin(*RATING_FIELDS) & ~col("is_group")
    )
    segments = (
        mart.keyed(
            "policy_characteristics",
            "policy_locator",
            "start_timestamp",
            "end_timestamp",
            where=is_current(),
        )
        .join(
            mart["peril_characteristics"]
            .where(is_issued())
            .select(segment_key)
            .distinct(),
            segment_key,
        )
        .join(fields.groupBy(segment_key).agg(*latest_values), segment_key, "left")
    )
    return (
        resolve_overlaps(
            segments,
            "policy_locator",
            RATING_FIELDS,
            precedence=["start_timestamp", segment_key],
        )
        .transform(balanced_lookup, policy_books(mart), "policy_locator", "valid_from")
        .selectExpr(
            _VERSION_KEY,
            "policy_locator",
            "valid_from",
            "valid_to",
            *BOOK_KEYS,
            *RATING_FIELDS,
        )
    )


def _aggregate_by_version(facts: DataFrame) -> DataFrame:
    return facts.groupBy("version_key").agg(
        count("*").alias("transactions"), F.sum("amount").alias("amount")
    )


def _reconcile_with_ledger(
    ledger: DataFrame, versions: DataFrame, facts: DataFrame
) -> None:
    joined_df = _aggregate_by_version(facts).join(
        versions.groupBy("version_key").count(), "version_key", "full"
    )
    invalid_count_expr = expr("count_if(count IS DISTINCT FROM 1)")
    *fact_totals, invalid_key_count = joined_df.agg(
        or_zero(F.sum("transactions")), total_or_zero("amount"), invalid_count_expr
    ).first()
    if invalid_key_count:
        raise OutputCheckError(
            f"{invalid_key_count} keys do not have exactly one version"
        )
    if fact_totals != (
        ledger_totals := list(ledger.agg(count("*"), total_or_zero("amount")).first())
    ):
        raise OutputCheckError(
            "{} facts total {}, but {} ledger lines total {}".format(
                *fact_totals, *ledger_totals
            )
        )
    logger.info("%d facts total %s, like the ledger", *fact_totals)
