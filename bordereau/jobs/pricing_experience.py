"""Builds the base table for pricing studies: exposure, earned premium and losses per peril segment and quarter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from bordereau.functions.dates import (
    DEFAULT_ZONE,
    YEAR_MILLIS,
    quarter_label,
    quarter_number,
    quarter_start,
)
from bordereau.functions.money import TOTAL, earned_premium_booked, or_zero
from bordereau.functions.validity import in_period, is_issued_and_current
from bordereau.operators.joins import lookup
from bordereau.plans.books import BOOK_KEYS, policy_books
from bordereau.plans.claims import sub_claims_with_cover
from bordereau.plans.coverage import find_hot_segment_keys
from bordereau.plans.incurred import with_costs
from bordereau.sources.files import replace_parquet
from bordereau.sources.mart import Mart
from bordereau.sources.run_log import RunLog
from bordereau.sources.scratch import materialize, temporary_tables

_SEGMENT_KEY = "peril_characteristics_locator"
_COST_COLUMNS = ("paid", "outstanding")


def pricing_experience_table(
    mart: Mart, start: int, end: int, output: str, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Writes the period's experience to `output/experience/quarter=<yyyy-Qn>` and returns the written table.

    There is one row per current peril segment and quarter that it covers. A sub-claim is attributed to its incident
    quarter and the segment that `claim_coverage_check` matches, with its paid and outstanding amounts as of `end`.
    Non-discarded sub-claims that match no row go to `output/unmatched` with their amounts and a `reason`, so the two
    outputs add up to total losses. A rerun overwrites both.
    """
    current_segments = mart.keyed(
        "peril_characteristics",
        "policy_locator",
        "premium",
        "start_timestamp",
        "end_timestamp",
        where=is_issued_and_current(),
    )
    segments = find_hot_segment_keys(mart).join(
        current_segments, policy_books(mart), "policy_locator"
    )
    with RunLog(mart.spark, output).run(), temporary_tables():
        segments = materialize(segments, "priced-segments")
        sub_claims = materialize(
            _assign_sub_claims(mart, segments, start, end, tz), "placed-sub-claims"
        )
        replace_parquet(
            sub_claims.where("reason IS NOT NULL").drop("quarter"),
            f"{output}/unmatched",
        )
        aggregations = count("*").alias("sub_claims"), *(
            F.sum(name).alias(name) for name in _COST_COLUMNS
        )
        losses = (
            sub_claims.where("reason IS NULL")
            .groupBy(_SEGMENT_KEY, "quarter")
            .agg(*aggregations)
        )
        experience = (
            _explode_coverage_quarters(segments, start, end, tz)
            .join(losses, [_SEGMENT_KEY, "quarter"], "left")
            .withColumns({name: or_zero(name).cast(TOTAL) for name in _COST_COLUMNS})
            .withColumns(
                {
                    "quarter": quarter_label("quarter"),
                    "sub_claims": or_zero("sub_claims"),
                }
            )
        )
        return replace_parquet(experience, f"{output}/experience", divided_by="quarter")


def _explode_coverage_quarters(
    segments: DataFrame, start: int, end: int, tz: str
) -> DataFrame:
    def earned_premium_at(time_column: str) -> Column:
        return when(
            col(time_column) > col("start_timestamp"),
            earned_premium_booked(time_column, tz),
        ).otherwise(0)

    overlap_start = greatest("start_timestamp", lit(start))
    overlap_end = least("end_timestamp", lit(end))
    return (
        segments.where(
            expr("start_timestamp < end_timestamp") & (overlap_start < overlap_end)
        )
        .withColumn(
            "quarter",
            explode(
                sequence(
                    quarter_number(overlap_start, tz),
                    quarter_number(overlap_end - 1, tz),
                )
            ),
        )
        .withColumn("opens", greatest(overlap_start, quarter_start("quarter", tz)))
        .withColumn("closes", least(overlap_end, quarter_start(col("quarter") + 1, tz)))
        .withColumn("exposure_years", expr("closes - opens") / YEAR_MILLIS)
        .withColumn(
            "earned_premium",
            (earned_premium_at("closes") - earned_premium_at("opens")).cast(TOTAL),
        )
        .select(
            _SEGMENT_KEY,
            "quarter",
            "policy_locator",
            *BOOK_KEYS,
            "exposure_years",
            "earned_premium",
        )
    )


def _assign_sub_claims(
    mart: Mart, segments: DataFrame, start: int, end: int, tz: str
) -> DataFrame:
    """Returns each non-discarded sub-claim with its segment, quarter and costs, and a `reason` if it is unmatched."""
    reason = (
        when(col("verdict") == "unknown", "no incident time or peril")
        .when(col("verdict") == "not covered", "not covered")
        .when(~in_period("incident_timestamp", start, end), "outside the period")
        .when(col("has_policy").isNull(), "segment without a policy")
    )
    return (
        sub_claims_with_cover(mart, "loss_reserve_id", "expense_reserve_id")
        .transform(with_costs, mart, end)
        .transform(
            lookup,
            segments.selectExpr(_SEGMENT_KEY, "true AS has_policy"),
            _SEGMENT_KEY,
            "left",
            "claim_locator",
        )
        .select(
            "claim_locator",
            "sub_claim_locator",
            _SEGMENT_KEY,
            quarter_number("incident_timestamp", tz).alias("quarter"),
            or_zero("paid").cast(TOTAL).alias("paid"),
            (or_zero("loss_outstanding") + or_zero("expense_outstanding"))
            .cast(TOTAL)
            .alias("outstanding"),
            reason.alias("reason"),
        )
    )
