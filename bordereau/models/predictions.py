"""Claim frequency, claim severity and lapse models.

Each model trains on the rows before `train_before` and scores the rest, returning predictions alongside actual
outcomes. The result is an out-of-time validation, with no leakage of holdout outcomes into the model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    sort_array,
)

from bordereau.functions.dates import YEAR_MILLIS
from bordereau.functions.money import total
from bordereau.functions.text import category
from bordereau.functions.validity import is_issued
from bordereau.models.experience import attributes_at_inception, policy_experience
from bordereau.models.glm import fit_factor_model, factor_level
from bordereau.operators.joins import lookup
from bordereau.plans.losses import paid_per_sub_claim
from bordereau.sources.mart import Mart
from bordereau.sources.scratch import materialize


def claim_frequency_model(
    mart: Mart,
    train_before: int,
    through: int,
    fields: Sequence[str] = ("territory", "credit_tier"),
) -> DataFrame:
    """Predict claim counts for policies starting on or after `train_before`, over their exposure before `through`.

    Fits a Poisson model of claims per exposure year on the product and the custom `fields`.
    """
    policies = _add_factor_levels(
        policy_experience(mart, through), mart, ["product_name"], fields
    )
    is_train = col("policy_start_timestamp") < train_before
    scored = _score_holdout(
        policies, is_train, "poisson", col("claims"), col("exposure_years")
    )
    expected_claims_sql = "prediction * exposure_years AS expected_claims"
    return scored.selectExpr(
        "policy_locator", "exposure_years", "claims", expected_claims_sql
    )


def lapse_model(
    mart: Mart,
    train_before: int,
    through: int,
    fields: Sequence[str] = ("channel", "credit_tier"),
) -> DataFrame:
    """Predict the probability of a lapse within 365 days for policies starting on or after `train_before`.

    Fits a logistic model on the product, the payment schedule and the custom `fields` at inception. Only
    policies whose first year had ended by `through` are included.
    """
    first_lapses = (
        mart["policy_modification"]
        .where(is_issued() & (col("type") == "lapse"))
        .groupBy("policy_locator")
        .agg(F.min("effective_timestamp").alias("lapsed_at"))
    )
    start = col("policy_start_timestamp")
    factors = ["product_name", "payment_schedule_name"]
    policies = (
        mart.keyed(
            "policy",
            "policy_start_timestamp",
            *factors,
            where=is_issued() & (start < through - YEAR_MILLIS)
        )
        .join(first_lapses, "policy_locator", "left")
        .withColumn("lapsed", (col("lapsed_at") < start + YEAR_MILLIS).eqNullSafe(True))
        .transform(_add_factor_levels, mart, factors, fields)
    )
    scored = _score_holdout(policies, start < train_before, "binomial", col("lapsed"))
    return scored.selectExpr(
        "policy_locator", "lapsed", "prediction AS lapse_probability"
    )


def claim_severity_model(mart: Mart, train_before: int, through: int) -> DataFrame:
    """Predict the cost of each paid claim created on or after `train_before` and before `through`.

    Fits a gamma model on the claim's product, sub-claim count and peril types.
    Choose `through` early enough for the claims to have been paid out.
    """
    claim_columns = ["claim_locator", "claim_product_name", "claim_created_timestamp"]
    claim_levels = array(
        factor_level("product", category("claim_product_name")),
        factor_level("sub_claims", count("*")),
    )
    peril_levels = sort_array(collect_set(factor_level("peril", category("name"))))
    claims = (
        mart.claim_lines()
        .where(~col("discarded") & (col("claim_created_timestamp") < through))
        .transform(
            lookup,
            paid_per_sub_claim(mart["claim_payable"]),
            "sub_claim_locator",
            "left",
            "claim_locator",
        )
        .transform(
            lookup,
            mart.keyed("peril", "name"),
            "peril_locator",
            "left",
            "claim_locator",
        )
        .groupBy(*claim_columns)
        .agg(
            total("paid").alias("net_paid"),
            concat(claim_levels, peril_levels).alias("levels"),
        )
        .where("net_paid > 0")
    )
    scored = _score_holdout(
        claims, col("claim_created_timestamp") < train_before, "gamma", col("net_paid")
    )
    return scored.selectExpr("claim_locator", "net_paid", "prediction AS expected_paid")


def _add_factor_levels(
    policies: DataFrame, mart: Mart, columns: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Add a `levels` array built from the given policy `columns` and custom `fields`."""
    column_levels = array(
        *(factor_level(column, category(column)) for column in columns)
    )
    if not fields:
        return policies.withColumn("levels", column_levels)
    enriched = policies.join(
        attributes_at_inception(mart, fields), "policy_locator", "left"
    )
    null_levels = lit(list(fields))
    return enriched.withColumn(
        "levels", concat(column_levels, coalesce("attributes", null_levels))
    ).drop("attributes")


def _score_holdout(
    df: DataFrame,
    is_train: Column,
    family: str,
    outcome: Column,
    weight: Column | None = None,
) -> DataFrame:
    df = materialize(df.withColumn("trains", is_train.eqNullSafe(True)), "model-rows")
    model = fit_factor_model(
        df.where("trains"), family, outcome, lit(1) if weight is None else weight
    )
    return model.predict(df.where("NOT trains"))
