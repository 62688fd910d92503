"""Training data for the policy models: each policy's exposure, claim count and rating attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, least, lit, when

from bordereau.functions.dates import YEAR_MILLIS
from bordereau.functions.text import category
from bordereau.functions.validity import is_issued, is_current
from bordereau.models.glm import factor_level
from bordereau.sources.mart import Mart


def policy_experience(mart: Mart, cutoff: int) -> DataFrame:
    """Return the issued policies that were on risk before `cutoff`, with their `exposure_years` and `claims`.

    Exposure is summed over insured items, so a policy with two cars accrues two exposure years per year.
    """
    millis_on_risk = least("end_timestamp", lit(cutoff)) - col("start_timestamp")
    exposure = (
        mart["exposure_characteristics"]
        .where(
            is_current()
            & expr("start_timestamp < end_timestamp")
            & (col("start_timestamp") < cutoff)
        )
        .groupBy("exposure_locator")
        .agg(F.sum(millis_on_risk.cast("double")).alias("millis"))
        .join(mart.keyed("exposure", "policy_locator"), "exposure_locator")
        .groupBy("policy_locator")
        .agg((F.sum("millis") / YEAR_MILLIS).alias("exposure_years"))
    )
    claim_counts = (
        mart["claim"]
        .where("discarded = false")
        .groupBy("policy_locator")
        .agg(count("*").alias("claims"))
    )
    return (
        mart.keyed(
            "policy", "product_name", "policy_start_timestamp", where=is_issued()
        )
        .join(exposure, "policy_locator")
        .join(claim_counts, "policy_locator", "left")
        .fillna({"claims": 0})
    )


def attributes_at_inception(mart: Mart, fields: Sequence[str]) -> DataFrame:
    """Return `policy_locator` and `attributes`, an array of `field=value` from the policy's earliest-starting segments.

    Later segments are never used, even to fill a missing value, because their existence alone would leak
    information about the policy's outcome.
    """
    join_key = "policy_characteristics_locator"
    value_cols = [f"value_{n}" for n in range(len(fields))]
    field_name = col("field_name")
    field_value = category("field_value")
    segment_values = (
        mart["policy_characteristics_fields"]
        .where(field_name.isin(*fields) & ~col("is_group"))
        .groupBy(join_key)
        .agg(
            *(
                F.min(when(field_name == field, field_value)).alias(value_col)
                for field, value_col in zip(fields, value_cols)
            )
        )
    )
    inception_levels = (
        factor_level(
            field,
            expr(
                f"min(struct(start_timestamp, {value_col} IS NULL, {value_col})).{value_col}"
            ),
        )
        for field, value_col in zip(fields, value_cols)
    )
    return (
        mart.keyed(
            "policy_characteristics",
            "policy_locator",
            "start_timestamp",
            where="start_timestamp IS NOT NULL",
        )
        .join(segment_values, join_key, "left")
        .groupBy("policy_locator")
        .agg(array(*inception_levels).alias("attributes"))
    )
