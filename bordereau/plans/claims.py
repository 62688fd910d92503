"""Claims reports: status, reserves, payments and backlog.

A claim has one sub-claim per claimed peril, a version history, and payables on its sub-claims.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    struct,
)

from bordereau.functions.dates import DAY_MILLIS, Months, month_label
from bordereau.functions.money import total_or_zero
from bordereau.functions.validity import in_period, is_issued_and_current
from bordereau.operators.graph import find_roots
from bordereau.operators.intervals import find_covering_intervals
from bordereau.operators.joins import lookup, with_children
from bordereau.operators.latest import latest_per_group, latest_with_ties
from bordereau.operators.periods import state_periods
from bordereau.sources.mart import Mart
from bordereau.sources.scratch import materialize


def claims_as_of(mart: Mart, as_of: int) -> DataFrame:
    """Return non-discarded claims at `as_of` with their status and reserve ids, oldest first.

    The status comes from the version with the latest timestamp. A claim has one row per sub-claim and per
    version tied on that timestamp. Claims without a version are excluded.
    """
    versions = mart["claim_version"].where(col("created_timestamp") <= as_of)
    state_cols = ("claim_status", "incident_timestamp", "notification_timestamp")
    latest = latest_with_ties(versions, ["claim_locator"], "created_timestamp").select(
        "claim_locator", "id", *state_cols
    )
    return (
        mart.claim_lines(keep_empty_claims=True)
        .where(~col("discarded") & (col("claim_created_timestamp") <= as_of))
        .transform(
            lookup, mart.keyed("policy", "policyholder_locator"), "policy_locator"
        )
        .transform(lookup, latest, "claim_locator")
        .orderBy("claim_created_timestamp", "id", "sub_claim_locator")
        .selectExpr(
            "policyholder_locator",
            "policy_locator",
            "claim_locator",
            "claim_created_timestamp AS created_timestamp",
            "claim_product_name AS product_name",
            "loss_reserve_id",
            "expense_reserve_id",
            *state_cols,
        )
    )


def claim_reserves(mart: Mart, as_of: int) -> DataFrame:
    """Return sub-claims created by `as_of` with their reserve ids and peril, joined to the sub-claim's own policy.

    Unlike `claims_as_of`, this includes discarded claims and takes the status from the version with the highest id.
    """
    versions = mart["claim_version"].where(col("created_timestamp") <= as_of)
    statuses = latest_per_group(versions, ["claim_locator"], ["id"]).select(
        "claim_locator", "claim_status"
    )
    return (
        mart.claim_lines()
        .where(col("sub_claim_created_timestamp") <= as_of)
        .withColumn("policy_locator", col("sub_claim_policy_locator"))
        .transform(
            lookup,
            mart.keyed("policy", "policyholder_locator", "product_name"),
            "policy_locator",
        )
        .transform(lookup, mart.keyed("peril", "name AS peril_name"), "peril_locator")
        .transform(lookup, statuses, "claim_locator", "left")
        .select(
            "policyholder_locator",
            "policy_locator",
            "claim_locator",
            "sub_claim_locator",
            "loss_reserve_id",
            "expense_reserve_id",
            "product_name",
            "peril_locator",
            "peril_name",
            "claim_status",
        )
    )


def claim_payables(
    mart: Mart, start: int, end: int, restrict_to_window: bool = False
) -> DataFrame:
    """Return claim payments with their claim, peril and exposure, ordered by creation time.

    An original payment created in the period is flagged `was_reversed`, with one row per reversal that references
    it. Unless `restrict_to_window` is set, all payables are returned and the period affects only that flag.
    """
    is_original_in_period = col("reversed_locator").isNull() & in_period(
        "created_timestamp", start, end
    )
    reversals = mart["claim_payable"].where("reversed_locator IS NOT NULL")
    reversals = reversals.selectExpr(
        "reversed_locator AS locator",
        "locator AS reversal",
        "comment AS reversal_comment",
    )
    payables = with_children(
        mart["claim_payable"].where(is_original_in_period), reversals, ["locator"]
    )
    if not restrict_to_window:
        other_payables = mart["claim_payable"].where(
            ~is_original_in_period.eqNullSafe(True)
        )
        payables = payables.unionByName(other_payables, allowMissingColumns=True)
    sub_claims = (
        mart.claim_lines()
        .transform(
            lookup,
            mart.keyed("policy", "policyholder_locator", "currency"),
            "policy_locator",
        )
        .transform(
            lookup, mart.keyed("peril", "exposure_locator", "name"), "peril_locator"
        )
        .transform(
            lookup, mart.keyed("exposure", "name AS exposure_name"), "exposure_locator"
        )
    )
    return (
        lookup(payables, sub_claims, "sub_claim_locator")
        .orderBy("created_timestamp", "locator", "reversal")
        .selectExpr(
            "policyholder_locator",
            "policy_locator",
            "currency",
            "claim_product_name AS product_name",
            "exposure_locator",
            "exposure_name",
            "peril_locator",
            "name",
            "claim_locator AS claim_id",
            "sub_claim_locator AS subclaim_id",
            "sub_claim_created_timestamp AS subclaim_created_timestamp",
            "locator AS payable_id",
            "amount AS payable_amount",
            "reserve_type",
            "recipient",
            "comment",
            "string(reversal IS NOT NULL) AS was_reversed",
            "reversal_comment",
        )
    )


def reversal_chains(mart: Mart) -> DataFrame:
    """Resolve each payable to the root payment of its reversal chain and compute the chain's net amount.

    A chain is `broken` if its root reverses a missing payable or if it contains a cycle. Cyclic chains have a
    null root, depth, size and net amount.
    """
    payables = mart["claim_payable"]
    payable_keys = payables.selectExpr("locator AS reversed_locator")
    edges = lookup(
        payables.select("locator", "reversed_locator"), payable_keys, "reversed_locator"
    )
    roots = find_roots(edges).selectExpr(
        "node AS locator", "root", "depth", "true AS is_linked"
    )
    nodes = payables.join(roots, "locator", "left").selectExpr(
        "locator",
        "if(is_linked, root, locator) AS root_locator",
        "int(if(is_linked, depth, 0)) AS depth",
        "is_linked IS NULL AND reversed_locator IS NOT NULL AS is_orphan",
        "amount",
    )
    chains = nodes.groupBy("root_locator").agg(
        F.max("is_orphan").alias("broken"),
        count("*").alias("chain_size"),
        total_or_zero("amount").alias("chain_net"),
    )
    return lookup(
        nodes, chains, "root_locator", "left", spread_by="locator"
    ).selectExpr(
        "locator",
        "root_locator",
        "depth",
        "coalesce(broken, true) AS broken",
        "chain_size",
        "chain_net",
    )


def latest_incident_timestamps(mart: Mart) -> DataFrame:
    """Return each claim's `incident_timestamp` from the version with the highest id."""
    latest_timestamp = max_by("incident_timestamp", "id").alias("incident_timestamp")
    return mart["claim_version"].groupBy("claim_locator").agg(latest_timestamp)


def claim_coverage_check(mart: Mart) -> DataFrame:
    """Classify each non-discarded sub-claim's peril as `covered` or `not covered` at the time of the incident.

    Each row includes the number of covering segments and the locator of the most recently issued one. The verdict
    is `unknown` if the incident time or peril is null.
    """
    return sub_claims_with_cover(mart)


def sub_claims_with_cover(mart: Mart, *extra_cols: str) -> DataFrame:
    """Return the rows of `claim_coverage_check` with `extra_cols` passed through from their claim lines."""
    incident_keys = ["peril_locator", "incident_timestamp"]
    sub_claims = (
        mart.claim_lines()
        .where("discarded = false")
        .transform(lookup, latest_incident_timestamps(mart), "claim_locator", "left")
        .select("claim_locator", "sub_claim_locator", *extra_cols, *incident_keys)
        .transform(materialize, "incidents")
    )
    segments = (
        mart["peril_characteristics"]
        .where(is_issued_and_current())
        .transform(
            lookup, sub_claims.select("peril_locator").distinct(), "peril_locator"
        )
        .withColumn("issue", struct("issued_timestamp", "locator"))
    )
    verdict_sql = """
        CASE WHEN peril_locator IS NULL OR incident_timestamp IS NULL THEN 'unknown'
             WHEN intervals > 0 THEN 'covered' ELSE 'not covered' END
    """
    matches = find_covering_intervals(sub_claims, segments, *incident_keys, "issue")
    return lookup(
        sub_claims, matches, incident_keys, "left", spread_by="claim_locator"
    ).selectExpr(
        *sub_claims.columns,
        "coalesce(intervals, 0) AS covering_segments",
        "best.locator AS peril_characteristics_locator",
        f"{verdict_sql} AS verdict",
    )


def claim_status_history(mart: Mart) -> DataFrame:
    """Return each claim's status periods, numbered in order, with their validity range and duration."""
    periods = state_periods(
        mart["claim_version"],
        "claim_locator",
        "created_timestamp",
        "claim_status",
        ["id"],
    )
    return periods.selectExpr(
        "claim_locator",
        "int(period_number) AS period_number",
        "claim_status",
        "valid_from",
        "valid_to",
        "valid_to - valid_from AS duration_millis",
    )


def claim_backlog_monthly(mart: Mart, months: Months) -> DataFrame:
    """Count non-discarded claims at each month end by product and status, with their mean age in days.

    Versions are first deduplicated to the latest per claim and month, so the size of each collected array is
    bounded by the number of months.
    """
    is_created_by_end = col("created_timestamp") <= months.end
    first_month = months.first_closing_from("created_timestamp")
    versions = (
        mart["claim_version"].where(is_created_by_end).withColumn("since", first_month)
    )
    status_history = (
        latest_per_group(
            versions, ["claim_locator", "since"], ["created_timestamp", "id"]
        )
        .groupBy("claim_locator")
        .agg(expr("collect_list(struct(since, claim_status)) AS log"))
    )
    status = expr("array_max(filter(log, entry -> entry.since <= month)).claim_status")
    return (
        mart.keyed(
            "claim",
            "product_name",
            "created_timestamp",
            where=is_created_by_end & ~col("discarded"),
        )
        .join(status_history, "claim_locator", "left")
        .withColumn("month", explode(sequence(first_month, lit(months.last))))
        .withColumns(
            {
                "claim_status": status,
                "age": months.close("month") - col("created_timestamp"),
            }
        )
        .groupBy("month", "product_name", "claim_status")
        .agg(
            count("*").alias("claims"), (avg("age") / DAY_MILLIS).alias("mean_age_days")
        )
        .withColumn("month", month_label("month"))
    )
