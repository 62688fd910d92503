"""Coverage reports: point-in-time, period and daily views of what is insured."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, when

from bordereau.functions.dates import (
    DEFAULT_ZONE,
    day_number,
    format_date,
    to_day_number,
)
from bordereau.functions.money import TOTAL, or_zero, total, total_or_zero
from bordereau.functions.validity import (
    covers,
    is_issued_and_current,
    is_issued_and_current_at,
    overlaps_period,
    is_current,
    is_current_at,
)
from bordereau.operators.fields import (
    SEGMENT_KEYS,
    pack_field_lists,
    flatten_fields,
    materialize_with_cells,
)
from bordereau.operators.intervals import assign_spans
from bordereau.operators.joins import HotKeys, lookup
from bordereau.operators.periods import totals_by_period
from bordereau.plans.books import BOOK_KEYS, policy_books
from bordereau.sources.mart import Mart
from bordereau.sources.schemas import LEVELS
from bordereau.sources.scratch import materialize

_COVER_COLUMNS = (
    "product_name",
    "policy_id",
    "payment_schedule_name",
    "exposure_locator",
    "exposure_name",
    "peril_locator",
    "peril_name",
    "issued_date",
    "premium",
    "coverage_start",
    "coverage_end",
)
ON_RISK_COLUMNS = (
    *_COVER_COLUMNS,
    "policy_characteristics_locator",
    "exposure_characteristics_locator",
)
ALL_POLICIES_COLUMNS = (*_COVER_COLUMNS, "modification_name")

_FIELD_LIST_COLUMNS = tuple(f"{level}_fields" for level in LEVELS)


class FlatCover(NamedTuple):
    """Inputs to a flat report: its coverage rows, their hot join keys and, once materialized, their field cells."""

    rows: DataFrame
    hot: HotKeys
    cells: DataFrame | None = None


def on_risk(mart: Mart, product: str, as_of: int, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Return a product's coverage in force at `as_of`, with each level's custom fields as JSON, sorted by policy.

    There is one row per peril segment that is current and in force along with its exposure and policy
    segments. The result reflects the latest data for that date and includes coverage that was never issued.
    """
    hot = find_hot_segment_keys(mart)
    df = _with_field_lists(cover_at(mart, product, as_of, tz, hot), mart, hot)
    # The second sort key lets the range partitioner split a large policy across partitions.
    return df.orderBy("policy_id", "peril_characteristics_locator").select(
        *ON_RISK_COLUMNS, *_FIELD_LIST_COLUMNS
    )


def on_risk_flat(
    mart: Mart,
    product: str,
    as_of: int,
    tz: str = DEFAULT_ZONE,
    columns: Sequence[str] | None = None,
    cover: FlatCover | None = None,
) -> DataFrame:
    """Return the rows of `on_risk`, unsorted, with custom fields pivoted into `columns` (default: all fields present).

    Pass `cover` to reuse a result of `materialize_flat_covers`.
    """
    if cover is None:
        hot = find_hot_segment_keys(mart)
        cover = FlatCover(cover_at(mart, product, as_of, tz, hot), hot)
    return flatten_fields(
        cover.rows,
        mart.custom_fields(),
        ON_RISK_COLUMNS,
        columns,
        cover.hot,
        cover.cells,
    )


def all_policies(
    mart: Mart, product: str, start: int, end: int, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Return a product's current peril segments that overlap `[start, end]`, with their modification and JSON fields.

    Both bounds are inclusive, and the exposure and policy segments may be in any state.
    """
    hot = find_hot_segment_keys(mart)
    df = _with_field_lists(
        cover_in_period(mart, product, start, end, tz, hot), mart, hot
    )
    return df.select(*ALL_POLICIES_COLUMNS, *_FIELD_LIST_COLUMNS)


def all_policies_flat(
    mart: Mart,
    product: str,
    start: int,
    end: int,
    tz: str = DEFAULT_ZONE,
    columns: Sequence[str] | None = None,
    cover: FlatCover | None = None,
) -> DataFrame:
    """Return the rows of `all_policies` with custom fields pivoted into `columns` (default: all fields present).

    Pass `cover` to reuse a result of `materialize_flat_covers`.
    """
    if cover is None:
        hot = find_hot_segment_keys(mart)
        cover = FlatCover(cover_in_period(mart, product, start, end, tz, hot), hot)
    return flatten_fields(
        cover.rows,
        mart.custom_fields(),
        ALL_POLICIES_COLUMNS,
        columns,
        cover.hot,
        cover.cells,
    )


def materialize_flat_covers(
    mart: Mart, product: str, start: int, end: int, tz: str = DEFAULT_ZONE
) -> list[FlatCover]:
    """Materialize the inputs to `on_risk_flat` at `start` and to `all_policies_flat`, computing shared steps once."""
    hot = find_hot_segment_keys(mart)
    cover_dfs = cover_at(mart, product, start, tz, hot), cover_in_period(
        mart, product, start, end, tz, hot
    )
    return [
        FlatCover(df, hot, cells)
        for df, cells in materialize_with_cells(cover_dfs, mart.custom_fields())
    ]


def on_risk_as_known(mart: Mart, as_of: int, known_at: int) -> DataFrame:
    """Return the coverage in force at `as_of` as recorded at `known_at`, a reproducible bitemporal view for audits.

    Later changes neither add nor remove rows; `replaced_since` flags the rows they have superseded.
    """
    in_force = covers(as_of)
    was_current = is_current_at(known_at)
    replaced_flag_sql = "replaced_timestamp IS NOT NULL AS {}_replaced".format
    exposure_segments = mart.keyed(
        "exposure_characteristics",
        "exposure_locator",
        replaced_flag_sql("exposure"),
        where=in_force & was_current,
    )
    policy_segments = mart.keyed(
        "policy_characteristics",
        replaced_flag_sql("policy"),
        where=in_force & was_current,
    )
    hot = find_hot_segment_keys(mart)
    return (
        mart["peril_characteristics"]
        .where(in_force & is_issued_and_current_at(known_at))
        .withColumnRenamed("locator", "peril_characteristics_locator")
        .transform(hot.join, exposure_segments, "exposure_characteristics_locator")
        .transform(hot.join, policy_segments, "policy_characteristics_locator")
        .transform(hot.join, mart.keyed("policy", "product_name"), "policy_locator")
        .selectExpr(
            "peril_characteristics_locator",
            "policy_locator",
            "product_name",
            "exposure_locator",
            "peril_locator",
            "premium",
            "replaced_timestamp IS NOT NULL OR exposure_replaced OR policy_replaced AS replaced_since",
        )
    )


def on_risk_movement(mart: Mart, start: int, end: int) -> DataFrame:
    """Return perils whose coverage was `added`, `dropped` or `changed` in premium between `start` and `end`."""
    covers_start = covers(start)
    covers_end = covers(end)
    movement_sql = "if(premium_before IS NULL, 'added', if(premium_after IS NULL, 'dropped', 'changed')) AS movement"
    return (
        mart["peril_characteristics"]
        .where(
            is_issued_and_current()
            & col("peril_locator").isNotNull()
            & (covers_start | covers_end)
        )
        .groupBy("policy_locator", "peril_locator")
        .agg(
            total(when(covers_start, or_zero("premium"))).alias("premium_before"),
            total(when(covers_end, or_zero("premium"))).alias("premium_after"),
        )
        .where("premium_before IS DISTINCT FROM premium_after")
        .transform(lookup, mart.keyed("policy", "product_name"), "policy_locator")
        .selectExpr(
            "policy_locator",
            "peril_locator",
            "product_name",
            movement_sql,
            "premium_before",
            "premium_after",
        )
    )


def on_risk_daily(
    mart: Mart, first_day: str, last_day: str, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Return policy counts, segment counts and premium on risk at the start of each day, per product and currency.

    Instead of being exploded into one row per day, each segment emits a positive delta on its first day and a
    negative delta after its last, and cumulative sums give the daily totals. A policy is on risk while its running
    segment count is positive, so it is counted once even if its segments overlap. Deltas are pre-aggregated by
    policy and day, which limits even the largest policy to one row per day.
    """
    min_day = to_day_number(first_day)
    max_day = to_day_number(last_day)

    def ceil_to_day(column: str) -> Column:
        return least(
            greatest(day_number(col(column) - 1, tz) + 1, lit(min_day)),
            lit(max_day + 1),
        )

    deltas = (
        mart["peril_characteristics"]
        .where(is_issued_and_current() & expr("start_timestamp < end_timestamp"))
        .withColumns(
            {
                "joins": ceil_to_day("start_timestamp"),
                "leaves": ceil_to_day("end_timestamp"),
            }
        )
        .selectExpr(
            "policy_locator",
            "stack(2, joins, 1, premium, leaves, -1, -premium) AS (day, segments, premium)",
        )
        .groupBy("policy_locator", "day")
        .agg(F.sum("segments").alias("segments"), F.sum("premium").alias("premium"))
        .withColumn(
            "held",
            F.sum("segments").over(Window.partitionBy("policy_locator").orderBy("day")),
        )
        .withColumn("policies", expr("int(held > 0) - int(held - segments > 0)"))
        .join(policy_books(mart), "policy_locator")
    )
    daily_totals = totals_by_period(
        deltas, BOOK_KEYS, "day", ["policies", "segments", "premium"], min_day, max_day
    )
    return daily_totals.where("segments_to_date > 0").selectExpr(
        "date_from_unix_date(day) AS day",
        "product_name",
        "currency",
        "policies_to_date AS policies",
        "segments_to_date AS segments",
        f"CAST(premium_to_date AS {TOTAL}) AS premium",
    )


def coverage_spans(mart: Mart) -> DataFrame:
    """Merge each peril's segments into contiguous spans, with the overlap duration and gap since the previous span."""
    segments = mart["peril_characteristics"].where(
        is_issued_and_current() & col("peril_locator").isNotNull()
    )
    return (
        assign_spans(segments, ["peril_locator"], "locator")
        .groupBy("peril_locator", "span_start")
        .agg(
            F.max("end_timestamp").alias("span_end"),
            count("*").alias("segments"),
            total_or_zero("premium").alias("premium"),
            expr(
                "sum(end_timestamp - start_timestamp) - (max(end_timestamp) - span_start) AS doubled_millis"
            ),
            F.max("gap_before").alias("gap_before_millis"),
        )
    )


def find_hot_segment_keys(mart: Mart) -> HotKeys:
    """Find skewed foreign key values in the peril segments, such as a group policy and its few policy segments."""
    join_keys = [
        "policy_locator",
        "peril_locator",
        "policy_modification_locator",
        *SEGMENT_KEYS[:2],
    ]
    return HotKeys.find(
        mart["peril_characteristics"],
        join_keys,
        spread_by="peril_characteristics_locator",
    )


def cover_at(mart: Mart, product: str, as_of: int, tz: str, hot: HotKeys) -> DataFrame:
    """Return the rows of `on_risk` with segment keys instead of custom fields."""
    in_force = covers(as_of) & is_current()
    return _build_cover(mart, product, in_force, in_force, tz, hot).select(
        *_COVER_COLUMNS, *SEGMENT_KEYS
    )


def cover_in_period(
    mart: Mart, product: str, start: int, end: int, tz: str, hot: HotKeys
) -> DataFrame:
    """Return the rows of `all_policies` with segment keys instead of custom fields."""
    df = _build_cover(
        mart, product, overlaps_period(start, end) & is_current(), None, tz, hot
    )
    modifications = mart.keyed("policy_modification", "name AS modification_name")
    return hot.join(df, modifications, "policy_modification_locator").select(
        *ALL_POLICIES_COLUMNS, *SEGMENT_KEYS
    )


def _build_cover(
    mart: Mart,
    product: str,
    peril_filter: Column,
    parent_filter: Column | None,
    tz: str,
    hot: HotKeys,
) -> DataFrame:
    """Return the product's peril segments that pass both filters, with names, formatted dates and segment keys."""
    policies = mart.keyed(
        "policy",
        "product_name",
        "payment_schedule_name",
        where=col("product_name") == product,
    )
    exposure_segments = mart.keyed(
        "exposure_characteristics", "exposure_locator", where=parent_filter
    )
    policy_segments = mart.keyed("policy_characteristics", where=parent_filter)
    dates = {
        "issued_date": "issued_timestamp",
        "coverage_start": "start_timestamp",
        "coverage_end": "end_timestamp",
    }
    return (
        mart["peril_characteristics"]
        .where(peril_filter)
        .withColumnRenamed("locator", "peril_characteristics_locator")
        .transform(hot.join, policies, "policy_locator")
        .transform(hot.join, policy_segments, "policy_characteristics_locator")
        .transform(hot.join, exposure_segments, "exposure_characteristics_locator")
        .transform(
            lookup, mart.keyed("exposure", "name AS exposure_name"), "exposure_locator"
        )
        .transform(hot.join, mart.keyed("peril", "name AS peril_name"), "peril_locator")
        .withColumns(
            {
                name: format_date(timestamp_col, "yyyyMMdd", tz)
                for name, timestamp_col in dates.items()
            }
        )
        .withColumnRenamed("policy_locator", "policy_id")
    )


def _with_field_lists(cover: DataFrame, mart: Mart, hot: HotKeys) -> DataFrame:
    """Add a JSON field list per level. `cover` is materialized first so lists are built only for its segments."""
    df = cover = materialize(cover, "cover")
    # The policy field list is the largest, so join it last to minimize shuffle size.
    for level, key in zip(reversed(LEVELS), reversed(SEGMENT_KEYS)):
        referenced_keys = (
            cover.select(key) if level == "peril" else cover.select(key).distinct()
        )
        fields = mart[f"{level}_characteristics_fields"].join(
            referenced_keys, key, "left_semi"
        )
        field_lists = pack_field_lists(fields, [key], f"{level}_fields")
        df = (
            df.join(field_lists, key, "left")
            if level == "peril"
            else hot.join(df, field_lists, key, "left")
        )
    return df
