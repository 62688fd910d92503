"""Risk accumulation reports by territory, vehicle and household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, max_by, trunc

from bordereau.functions.dates import DEFAULT_ZONE, local_date
from bordereau.functions.money import total
from bordereau.functions.text import category, identifier, readable_amount
from bordereau.functions.validity import (
    covers,
    is_issued,
    is_issued_and_current,
    is_current,
)
from bordereau.operators.fields import last_field_value
from bordereau.operators.graph import connected_components
from bordereau.operators.intervals import assign_spans, find_overlaps
from bordereau.operators.joins import balanced_lookup, lookup
from bordereau.plans.claims import latest_incident_timestamps
from bordereau.plans.custom_fields import policy_field_values
from bordereau.sources.mart import Mart
from bordereau.sources.scratch import materialize, materialize_with_metrics

_HAS_FIELD_VALUE = "is_group = false AND trim(field_value) != ''"


def insured_value_accumulation(mart: Mart, as_of: int) -> DataFrame:
    """Aggregate the insured value in force at `as_of` by territory and currency.

    A risk is an exposure segment under a policy segment, counted once regardless of its number of perils. Territory
    and insured value are free-text custom fields. `unreadable` counts risks whose value is missing or unparseable
    and therefore excluded from the total.
    """
    policy_key = "policy_characteristics_locator"
    exposure_key = "exposure_characteristics_locator"
    territories = last_field_value(
        mart["policy_characteristics_fields"], policy_key, "territory", category
    )
    insured_values = last_field_value(
        mart["exposure_characteristics_fields"],
        exposure_key,
        "insured_value",
        readable_amount,
    )
    segments = mart["peril_characteristics"]
    return (
        segments.where(
            is_issued_and_current() & covers(as_of) & col(exposure_key).isNotNull()
        )
        .select("policy_locator", policy_key, exposure_key)
        .distinct()
        .transform(
            balanced_lookup,
            mart.keyed("policy", "currency"),
            "policy_locator",
            exposure_key,
            like=segments,
        )
        .transform(
            balanced_lookup,
            territories,
            policy_key,
            exposure_key,
            "left",
            like=segments,
        )
        .transform(lookup, insured_values, exposure_key, "left")
        .groupBy("territory", "currency")
        .agg(
            count("*").alias("risks"),
            expr("count_if(insured_value IS NULL) AS unreadable"),
            total("insured_value").alias("total_value"),
            F.max("insured_value").alias("largest_value"),
        )
    )


def claim_surges(
    mart: Mart, min_evidence: float = 8.0, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Find weeks in which a territory had far more incidents than expected, such as after a storm.

    `expected` is the territory's baseline share of all claims that week, which adjusts for growth and seasonality.
    `evidence` is the Poisson log-likelihood ratio of the actual count against `expected`. It exceeds 8 by chance in
    at most about one in 3,000 territory-weeks. Each policy uses its most recently saved territory.
    """
    territories = (
        policy_field_values(mart, "territory")
        .where(_HAS_FIELD_VALUE)
        .groupBy("policy_locator")
        .agg(max_by(category("field_value"), "id").alias("territory"))
    )
    weekly_claims = (
        mart.keyed("claim", "policy_locator", where="discarded = false")
        .join(
            latest_incident_timestamps(mart).where("incident_timestamp IS NOT NULL"),
            "claim_locator",
        )
        .transform(lookup, territories, "policy_locator")
        .groupBy(
            "territory",
            trunc(local_date("incident_timestamp", tz), "week").alias("week"),
        )
        .agg(count("*").alias("claims"))
    )
    weekly_claims, metrics = materialize_with_metrics(
        weekly_claims, "weekly-claims", claims=F.sum("claims")
    )
    weekly_totals = weekly_claims.groupBy("week").agg(F.sum("claims").alias("in_week"))
    territory_shares = weekly_claims.groupBy("territory").agg(
        (F.sum("claims") / metrics["claims"]).alias("usual_share")
    )
    return (
        weekly_claims.transform(lookup, weekly_totals, "week")
        .transform(lookup, territory_shares, "territory")
        .selectExpr("territory", "week", "claims", "in_week * usual_share AS expected")
        .withColumn(
            "evidence", expr("claims * ln(claims / expected) - (claims - expected)")
        )
        .where((col("claims") > col("expected")) & (col("evidence") >= min_evidence))
    )


def double_insured_vehicles(mart: Mart) -> DataFrame:
    """Find pairs of issued policies covering the same VIN at once, with the range from first to last overlap.

    Each policy's coverage of a vehicle is first merged into spans. Spans of the same policy never overlap, so
    every overlap found is between two different policies.
    """
    segments = mart.keyed(
        "exposure_characteristics",
        "exposure_locator",
        "start_timestamp",
        "end_timestamp",
        where=is_current(),
    )
    coverage = (
        mart["exposure_characteristics_fields"]
        .where(f"field_name = 'vin' AND {_HAS_FIELD_VALUE}")
        .withColumn("vin", identifier("field_value"))
        .transform(lookup, segments, "exposure_characteristics_locator")
        .transform(lookup, mart.keyed("exposure", "policy_locator"), "exposure_locator")
        .transform(lookup, mart.keyed("policy", where=is_issued()), "policy_locator")
        .select("id", "vin", "policy_locator", "start_timestamp", "end_timestamp")
        .transform(materialize, "vehicle-cover")
    )
    shared_vins = (
        coverage.groupBy("vin")
        .agg(expr("min(policy_locator) < max(policy_locator) AS shared"))
        .where("shared")
    )
    shared_coverage = materialize(
        lookup(coverage, shared_vins, "vin", "left_semi"), "shared-vehicle-cover"
    )
    spans = (
        assign_spans(shared_coverage, ["vin", "policy_locator"], "id")
        .groupBy("vin", "policy_locator", col("span_start").alias("start_timestamp"))
        .agg(F.max("end_timestamp").alias("end_timestamp"))
    )
    return (
        find_overlaps(spans, "vin", "policy_locator")
        .groupBy(
            "vin",
            least("earlier", "later").alias("policy_a"),
            greatest("earlier", "later").alias("policy_b"),
        )
        .agg(
            F.min("overlap_start").alias("overlap_start"),
            F.max("overlap_end").alias("overlap_end"),
        )
    )


def linked_policy_groups(mart: Mart) -> DataFrame:
    """Group policies into connected components linked by a shared policyholder or driving licence.

    Each policy gets its group's minimum locator and size. Policies with the same holder form a single node,
    and nodes sharing a licence are linked only to the one with the lowest ID, so the graph stays smaller
    than its input however widely a licence is shared.
    """
    policies = mart.keyed(
        "policy",
        "coalesce('holder ' || policyholder_locator, 'policy ' || locator) AS node",
    )
    licences = (
        policy_field_values(mart, "driver_license")
        .where(_HAS_FIELD_VALUE)
        .transform(lookup, policies, "policy_locator")
        .select(identifier("field_value").alias("licence"), "node")
        .distinct()
    )
    licence_hubs = licences.groupBy("licence").agg(
        F.min("node").alias("hub"), count("*").alias("nodes")
    )
    edges = (
        lookup(licences, licence_hubs.where("nodes > 1"), "licence")
        .where("node != hub")
        .select("node", "hub")
    )
    members = lookup(policies, connected_components(edges), "node", "left").selectExpr(
        "policy_locator", "coalesce(component, node) AS component"
    )
    members = materialize(members, "linked-policies")
    groups = members.groupBy("component").agg(
        F.min("policy_locator").alias("group_locator"), count("*").alias("group_size")
    )
    return lookup(members, groups, "component").drop("component")
