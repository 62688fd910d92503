"""Reports on the product-specific fields of policies, exposures and perils."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    expr,
    size,
    sort_array,
    when,
)

from bordereau.functions.validity import is_current
from bordereau.operators.fields import SEPARATOR, flatten_fields, pivot_fields
from bordereau.operators.joins import lookup
from bordereau.operators.ordered import OrderedGroups, lag
from bordereau.sources.mart import Mart

DRIVER_FIELDS = ("driver_firstname", "driver_lastname", "driver_designation")


def policy_field_values(mart: Mart, field_name: str) -> DataFrame:
    """Return the rows of one policy-level field with their `policy_locator`, regardless of segment state."""
    field_rows = mart["policy_characteristics_fields"].where(
        col("field_name") == field_name
    )
    return lookup(
        field_rows,
        mart.keyed("policy_characteristics", "policy_locator"),
        "policy_characteristics_locator",
    )


def field_group_summary(
    mart: Mart, group: str = "drivers", fields: Sequence[str] = DRIVER_FIELDS
) -> DataFrame:
    """Pivot `fields` into columns, with one row per policy segment and repeating group instance.

    Replaced segments are included. The rows are sorted by segment and instance.
    """
    instance_keys = ["policy_characteristics_locator", "parent_locator"]
    segment_columns = ["policy_locator", "start_timestamp", "end_timestamp"]
    group_fields = mart["policy_characteristics_fields"].where(
        col("parent_name") == group
    )
    return (
        pivot_fields(group_fields, instance_keys, fields, "fields")
        .transform(
            lookup,
            mart.keyed("policy_characteristics", *segment_columns),
            "policy_characteristics_locator",
        )
        .orderBy(*instance_keys)
        .select(*segment_columns, *instance_keys, "fields.*")
    )


def flatten_selected_fields(mart: Mart, columns: Sequence[str]) -> DataFrame:
    """Return every peril segment with the selected field columns, such as `policy_drivers_2_driver_lastname`.

    See `operators.fields.field_cells` for the column naming scheme and `field_catalog` for the available fields.
    """
    segments = mart.keyed(
        "peril_characteristics",
        "policy_characteristics_locator",
        "exposure_characteristics_locator",
    )
    return flatten_fields(
        segments, mart.custom_fields(), ["peril_characteristics_locator"], columns
    )


def field_catalog(mart: Mart) -> DataFrame:
    """Profile each custom field: usage, null and distinct counts, maximum repeats per segment and maximum length.

    A single scan counts each field both per segment and per value, and those counts are then aggregated per field.
    """
    field_keys = ["entity", "parent_name", "field_name"]
    return (
        mart.custom_fields()
        .where(
            "is_group = false AND field_name IS NOT NULL AND characteristics_locator IS NOT NULL"
        )
        .selectExpr(
            *field_keys,
            "stack(2, true, characteristics_locator, false, field_value) AS (per_segment, item)"
        )
        .groupBy(*field_keys, "per_segment", "item")
        .agg(count("*").alias("uses"))
        .groupBy(*field_keys)
        .agg(
            expr("sum(uses) FILTER (WHERE per_segment) AS field_rows"),
            expr("count_if(per_segment) AS segments"),
            expr("sum(if(item IS NULL, uses, 0)) AS null_values"),
            expr("count(item) FILTER (WHERE NOT per_segment) AS distinct_values"),
            expr("max(uses) FILTER (WHERE per_segment) AS max_per_segment"),
            expr("max(length(item)) FILTER (WHERE NOT per_segment) AS max_length"),
        )
    )


def field_changes(mart: Mart) -> DataFrame:
    """Return the ungrouped custom fields whose value changes between an owner's consecutive current segments.

    Values are compared as sorted sets of strings. Added fields have a null `old_value` and removed fields a null
    `new_value`. Each field is compared independently, so a segment can have any number of fields.
    """
    owner_keys = ["entity", "owner_locator"]
    transition_keys = ["locator", "previous_locator", "start_timestamp"]
    segments = (
        mart.upper_segments()
        .where(is_current())
        .dropna(subset=["owner_locator", "start_timestamp"])
    )
    transition_segments = (
        OrderedGroups.of(
            segments, ["owner_locator", "entity"], ["start_timestamp", "locator"]
        )
        .scan(previous_locator=lag("locator"))
        .to_frame()
        .where("previous_locator IS NOT NULL")
        .selectExpr(
            "*",
            "stack(2, false, previous_locator, true, locator) AS (is_new, characteristics_locator)",
        )
    )
    field_values = (
        mart.custom_fields()
        .where(
            "is_group = false AND parent_name IS NULL AND field_name IS NOT NULL AND field_value IS NOT NULL"
        )
        .select("characteristics_locator", "entity", "field_name", "field_value")
    )

    def concat_values(condition: Column) -> Column:
        distinct_values = sort_array(collect_set(when(condition, col("field_value"))))
        return when(size(distinct_values) > 0, array_join(distinct_values, SEPARATOR))

    return (
        lookup(field_values, transition_segments, ["characteristics_locator", "entity"])
        .groupBy(*transition_keys, *owner_keys, "field_name")
        .agg(
            concat_values(~col("is_new")).alias("old_value"),
            concat_values(col("is_new")).alias("new_value"),
        )
        .where("old_value IS DISTINCT FROM new_value")
        .select(*owner_keys, *transition_keys, "field_name", "old_value", "new_value")
        .withColumnRenamed("locator", "characteristics_locator")
    )
