"""Policy and policyholder reports: counts, listings and lookups."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from bordereau.functions.dates import instant_or_now
from bordereau.functions.money import total_or_zero
from bordereau.functions.validity import is_issued, is_issued_and_current
from bordereau.sources.mart import Mart
from bordereau.sources.schemas import MART_SCHEMAS


def policyholder_count(mart: Mart) -> DataFrame:
    """Count all policyholders, with or without a policy."""
    return mart["policyholder"].selectExpr("count(*) AS policyholder_count")


def policy_count(mart: Mart) -> DataFrame:
    """Count all policies, including quotes and policies that have ended."""
    return mart["policy"].selectExpr("count(*) AS policy_count")


def in_effect_policies(
    mart: Mart, as_of: int | None = None, schedule: str = "monthly"
) -> DataFrame:
    """Return issued, never-cancelled policies that start before and end after `as_of` (default: now).

    `schedule` is a case-insensitive LIKE pattern for the payment schedule name.
    """
    as_of = instant_or_now(as_of)
    return mart["policy"].where(
        is_issued()
        & col("cancellation_timestamp").isNull()
        & (col("policy_start_timestamp") < as_of)
        & (col("policy_end_timestamp") > as_of)
        & col("payment_schedule_name").ilike(schedule)
    )


def modification_counts(mart: Mart, policy_locator: str) -> DataFrame:
    """Count a policy's modifications by type. Those with a null type produce one row with a count of 0."""
    return (
        mart["policy_modification"]
        .where(col("policy_locator") == policy_locator)
        .groupBy(col("type").alias("modification_type"))
        .agg(count("type").alias("count"))
    )


def policy_grace_periods(mart: Mart, policy_locator: str) -> DataFrame:
    """Return all grace periods for a policy, settled or not."""
    periods = mart["grace_period"].where(col("policy_locator") == policy_locator)
    return periods.select(MART_SCHEMAS["grace_period"].names)


def policyholder_summary(mart: Mart) -> DataFrame:
    """Summarize policies, written premium, unpaid invoices and claims per policyholder and currency.

    The three child tables are unioned and aggregated per policy before a single join, which avoids
    join fan-out.
    """
    child_tables = [
        mart["peril_characteristics"]
        .where(is_issued_and_current())
        .select("policy_locator", "premium"),
        mart["invoice"]
        .where("status = 'unpaid'")
        .selectExpr("policy_locator", "1 AS unpaid"),
        mart["claim"]
        .where("discarded = false")
        .selectExpr("policy_locator", "1 AS claims"),
    ]
    policy_totals = (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), child_tables
        )
        .groupBy("policy_locator")
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ("premium", "unpaid", "claims")
            )
        )
    )
    policies = mart.keyed(
        "policy",
        "policyholder_locator",
        "currency",
        "policy_start_timestamp",
        where="policyholder_locator IS NOT NULL",
    )
    return (
        policies.join(policy_totals, "policy_locator", "left")
        .groupBy("policyholder_locator", "currency")
        .agg(
            count("*").alias("policies"),
            F.min("policy_start_timestamp").alias("first_start"),
            total_or_zero("premium").alias("written_premium"),
            expr("coalesce(sum(unpaid), 0) AS unpaid_invoices"),
            expr("coalesce(sum(claims), 0) AS claims"),
        )
    )
