"""Policy lifecycle reports: status, lapses, reinstatements and retention."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, expr, greatest, lit, when

from bordereau.functions.dates import Months, instant_or_now, month_label, month_number
from bordereau.functions.validity import in_period, is_issued, overlaps_period
from bordereau.operators.latest import latest_per_group
from bordereau.operators.ordered import OrderedGroups, running_min
from bordereau.operators.periods import state_periods, totals_by_period
from bordereau.sources.mart import Mart

# Maps each status-changing modification type to the resulting policy status.
STATUS_BY_MODIFICATION = {
    "create": "issued",
    "cancel": "cancelled",
    "lapse": "lapsed",
    "reinstate": "reinstated",
}
IN_GRACE_PERIOD = "in grace period"

# Sort key for status changes; the change that sorts last takes precedence.
PRECEDENCE = ("effective_timestamp", "issued_timestamp", "locator")


def status_changes(modifications: DataFrame) -> DataFrame:
    """Filter to status-changing modifications, issued or not, and add the resulting `status`."""
    status = create_map(
        *(lit(value) for pair in STATUS_BY_MODIFICATION.items() for value in pair)
    )[col("type")]
    return modifications.where(col("type").isin(*STATUS_BY_MODIFICATION)).withColumn(
        "status", status
    )


def active_grace_periods(grace_periods: DataFrame, as_of: int) -> DataFrame:
    """Return `policy_locator, in_grace` for each unsettled grace period active at `as_of` (bounds inclusive)."""
    active = grace_periods.where(
        col("settled_timestamp").isNull() & overlaps_period(as_of, as_of)
    )
    return active.selectExpr("policy_locator", "true AS in_grace")


def current_status() -> Column:
    """Build the `current_status` column: `IN_GRACE_PERIOD` when `in_grace` is true, otherwise `status`."""
    return (
        when(col("in_grace"), IN_GRACE_PERIOD)
        .otherwise(col("status"))
        .alias("current_status")
    )


def policy_status(mart: Mart, as_of: int | None = None) -> DataFrame:
    """Return each policy's status at `as_of` (default: now), based on its latest effective status change.

    An active grace period overrides that status. A policy with several active grace periods gets one row for each.
    """
    as_of = instant_or_now(as_of)
    effective_changes = status_changes(mart["policy_modification"]).where(
        col("effective_timestamp") <= as_of
    )
    return (
        latest_per_group(effective_changes, ["policy_locator"], PRECEDENCE)
        .join(
            active_grace_periods(mart["grace_period"], as_of), "policy_locator", "left"
        )
        .select("policy_locator", current_status())
    )


def policy_status_history(mart: Mart) -> DataFrame:
    """Build each policy's timeline of status periods, without gaps or overlaps. Grace periods are ignored."""
    time_column, *tie_breakers = PRECEDENCE
    changes = status_changes(mart["policy_modification"])
    return state_periods(
        changes, "policy_locator", time_column, "status", tie_breakers
    ).drop("period_number")


def grace_period_outcomes(mart: Mart, as_of: int) -> DataFrame:
    """Classify each grace period as `settled`, `lapsed`, still `open` at `as_of`, or `expired`.

    Also returns the first issued lapse within the period and the first reinstatement at or after that lapse. Both
    come from a reverse scan of the policy's timeline, which avoids joining grace periods to modifications.
    """
    # `turn` breaks timestamp ties (reinstatement, lapse, grace period) so that simultaneous events still match.
    modifications = (
        mart["policy_modification"]
        .where(is_issued() & expr("type IN ('lapse', 'reinstate')"))
        .dropna(subset=["policy_locator", "effective_timestamp"])
        .selectExpr(
            "policy_locator",
            "locator",
            "effective_timestamp AS instant",
            "type",
            "int(type = 'lapse') AS turn",
        )
    )
    periods = mart["grace_period"].selectExpr(
        "policy_locator",
        "locator",
        "start_timestamp AS instant",
        "2 AS turn",
        "end_timestamp",
        "settled_timestamp",
    )
    timeline = modifications.unionByName(periods, allowMissingColumns=True).withColumn(
        "backwards", -col("instant")
    )
    outcome = (
        when(col("settled_timestamp").isNotNull(), "settled")
        .when(col("lapse").isNotNull(), "lapsed")
        .when(col("end_timestamp") < as_of, "expired")
        .otherwise("open")
    )
    return (
        OrderedGroups.of(timeline, ["policy_locator"], ["backwards", "turn", "locator"])
        .scan(reinstated=running_min(expr("if(type = 'reinstate', instant, NULL)")))
        .scan(
            lapse=running_min(
                expr("if(type = 'lapse', struct(instant, reinstated), NULL)")
            )
        )
        .to_frame()
        .where("type IS NULL")
        .withColumn(
            "lapse",
            expr("if(lapse.instant BETWEEN instant AND end_timestamp, lapse, NULL)"),
        )
        .select(
            "policy_locator",
            col("locator").alias("grace_locator"),
            outcome.alias("outcome"),
            col("lapse.instant").alias("lapse_timestamp"),
            col("lapse.reinstated").alias("reinstate_timestamp"),
        )
    )


def retention_cohorts(mart: Mart, months: Months) -> DataFrame:
    """Compute the fraction of policies still in force at each month end, per product and start-month cohort."""
    coverage_end = expr(
        "if(policy_end_timestamp IS NULL, NULL, least(policy_end_timestamp, cancellation_timestamp))"
    )
    cohort_deltas = (
        mart["policy"]
        .where(
            is_issued() & in_period("policy_start_timestamp", months.start, months.end)
        )
        .withColumn("cohort", month_number("policy_start_timestamp", months.tz))
        .withColumn(
            "gone_by", greatest("cohort", months.first_closing_from(coverage_end))
        )
        .selectExpr(
            "product_name",
            "cohort",
            "stack(2, cohort, 1, 1, gone_by, 0, -1) AS (month, joined, retained)",
        )
    )
    by_month = totals_by_period(
        cohort_deltas,
        ["product_name", "cohort"],
        "month",
        ["joined", "retained"],
        "cohort",
        months.last,
    )
    return by_month.withColumn("start_month", month_label("cohort")).selectExpr(
        "product_name",
        "start_month",
        "month - cohort AS age",
        "joined_to_date AS cohort_size",
        "retained_to_date AS retained",
        "retained_to_date / joined_to_date AS retention",
    )
