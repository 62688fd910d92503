"""Track the current status of claims and policies from their change logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bordereau.plans.lifecycle import (
    PRECEDENCE,
    active_grace_periods,
    current_status,
    status_changes,
)
from bordereau.sources.keyed_table import TableSpec
from bordereau.sources.mart import Mart
from bordereau.streaming.live_table import LiveTable

_CLAIMS_SPEC = TableSpec(
    keys={"claim_locator": "string"},
    values={
        "version_id": ("bigint", "max(version_id)"),
        "claim_status": ("string", "max_by(claim_status, version_id)"),
        "incident_timestamp": ("bigint", "max_by(incident_timestamp, version_id)"),
        "notification_timestamp": (
            "bigint",
            "max_by(notification_timestamp, version_id)",
        ),
        "versions": ("bigint", "sum(versions)"),
        "first_closed_timestamp": ("bigint", "min(first_closed_timestamp)"),
    },
)
_LATEST_CHANGE_COLUMNS = {
    "effective_timestamp": "bigint",
    "issued_timestamp": "bigint",
    "locator": "string",
    "status": "string",
}
_POLICIES_SPEC = TableSpec(
    keys={"policy_locator": "string"},
    values={
        name: (column_type, f"max_by({name}, struct({', '.join(PRECEDENCE)}))")
        for name, column_type in _LATEST_CHANGE_COLUMNS.items()
    },
)


def claim_status(versions: DataFrame, output: str) -> LiveTable:
    """Track each claim's latest version (highest ID), version count and first closed timestamp."""

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.where("claim_locator IS NOT NULL").selectExpr(
            "*",
            "id AS version_id",
            "1 AS versions",
            "if(claim_status = 'closed', created_timestamp, NULL) AS first_closed_timestamp",
        )

    return LiveTable(versions, output, _CLAIMS_SPEC, prepare_batch)


def policy_status(
    modifications: DataFrame, mart: Mart, as_of: int, output: str
) -> LiveTable:
    """Track one status per policy at `as_of`, updating it as backdated modifications arrive.

    The table stores only the modification in effect, so it is valid only for this `as_of`. Grace periods from
    `mart` are applied at read time.
    """

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        is_effective = col("effective_timestamp") <= as_of
        return status_changes(batch_df).where(
            col("policy_locator").isNotNull() & is_effective
        )

    def apply_grace_periods(stored_df: DataFrame) -> DataFrame:
        grace_periods = active_grace_periods(mart["grace_period"], as_of).distinct()
        return stored_df.join(grace_periods, "policy_locator", "left").select(
            "policy_locator",
            col("locator").alias("modification_locator"),
            current_status(),
        )

    return LiveTable(
        modifications,
        output,
        _POLICIES_SPEC,
        prepare_batch,
        present=apply_grace_periods,
        parameters={"as_of": as_of},
    )
