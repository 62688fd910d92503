"""Merging and matching of half-open time intervals, `[start_timestamp, end_timestamp)`.

A join on a key with a range condition compares every pair that shares the key, which is quadratic in a
large group. These operators run a sweep line over each group instead, so their cost scales with the input
and output sizes. Intervals without a positive length are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from bordereau.operators.joins import lookup
from bordereau.operators.ordered import (
    OrderedGroups,
    lead,
    max_before,
    lag,
    running_max,
    running_sum,
)
from bordereau.sources.scratch import materialize

_IS_NON_EMPTY = "start_timestamp < end_timestamp"

# Ranks 1, 2, 3, ... are the leaves of a segment tree, in which `node` at `level` contains the ranks `r` with
# `r >> level = node`. A rank belongs to one node per level, and a range of ranks decomposes into at most two nodes
# per level. A range and a rank inside it therefore share exactly one node, so an equi-join can match them.
_NODE_KEYS = ("level", "node")


def assign_spans(intervals: DataFrame, keys: Sequence[str], identity: str) -> DataFrame:
    """Add `span_start`, shared by intervals in a group that overlap or touch, directly or transitively.

    The first interval of each span also gets `gap_before`, the time since the group's previous span.
    `identity` must uniquely identify an interval within its group.
    """
    starts_span = "coalesce(start_timestamp > reach, true)"
    return (
        OrderedGroups.of(
            intervals.where(_IS_NON_EMPTY), keys, ["start_timestamp", identity]
        )
        .scan(reach=max_before("end_timestamp"))
        .scan(span_start=running_max(expr(f"if({starts_span}, start_timestamp, NULL)")))
        .to_frame()
        .withColumn(
            "gap_before", expr(f"if({starts_span}, start_timestamp - reach, NULL)")
        )
        .drop("reach")
    )


def find_overlaps(intervals: DataFrame, key: str, label_col: str) -> DataFrame:
    """Return the overlapping interval pairs for each `key` as `key, earlier, later, overlap_start, overlap_end`.

    `earlier` and `later` are the intervals' labels, ordered by start. The combination of label and start must be
    unique per key. Each interval is paired with those that start after it and before its end. These have
    consecutive ranks, so only pairs that actually overlap are generated.
    """
    interval_cols = [key, label_col, "start_timestamp", "end_timestamp"]
    endpoints = intervals.where(_IS_NON_EMPTY).selectExpr(
        *interval_cols,
        "stack(2, start_timestamp, 1, end_timestamp, 0) AS (instant, opens)",
    )
    ranked = (
        OrderedGroups.of(
            endpoints, [key], ["instant", "opens", label_col, "start_timestamp"]
        )
        .scan(started=running_sum("opens"))
        .to_frame()
        .groupBy(*interval_cols)
        .agg(F.min("started").alias("rank"), F.max("started").alias("last_rank"))
        .transform(materialize, "ranked-intervals")
    )
    earlier_nodes = _explode_range_nodes(
        ranked.withColumn("first_rank", col("rank") + 1)
    ).selectExpr(
        key, *_NODE_KEYS, f"{label_col} AS earlier", "end_timestamp AS earlier_end"
    )
    return lookup(
        earlier_nodes, _explode_rank_nodes(ranked), [key, *_NODE_KEYS]
    ).selectExpr(
        key,
        "earlier",
        f"{label_col} AS later",
        "start_timestamp AS overlap_start",
        "least(earlier_end, end_timestamp) AS overlap_end",
    )


def find_covering_intervals(
    points: DataFrame, intervals: DataFrame, key: str, instant: str, priority_col: str
) -> DataFrame:
    """Return the `intervals` count and `best` priority for each distinct covered `key, instant` in `points`.

    `best` is the maximum `priority_col` among the covering intervals. That column must be unique per key.
    Intervals are pre-aggregated by segment tree node before the join to the points, which avoids a
    many-to-many join.
    """
    distinct_points = points.select(key, instant).dropna().distinct()
    endpoints = intervals.where(_IS_NON_EMPTY).selectExpr(
        key,
        priority_col,
        f"explode(array(start_timestamp, end_timestamp)) AS {instant}",
        "0 AS is_point",
    )
    events = endpoints.unionByName(
        distinct_points.withColumn("is_point", lit(1)), allowMissingColumns=True
    )
    # Endpoints sort before points at the same instant, so an endpoint counts only the points strictly before it.
    ranked_events = (
        OrderedGroups.of(
            materialize(events, "interval-events"),
            [key],
            [instant, "is_point", priority_col],
        )
        .scan(rank=running_sum("is_point"))
        .to_frame()
    )
    node_stats = (
        ranked_events.where("is_point = 0")
        .groupBy(key, priority_col)
        .agg((F.min("rank") + 1).alias("first_rank"), F.max("rank").alias("last_rank"))
        .transform(_explode_range_nodes)
        .groupBy(key, *_NODE_KEYS)
        .agg(count("*").alias("intervals"), F.max(priority_col).alias("best"))
    )
    return (
        lookup(
            _explode_rank_nodes(ranked_events.where("is_point = 1")),
            node_stats,
            [key, *_NODE_KEYS],
        )
        .groupBy(key, instant)
        .agg(F.sum("intervals").alias("intervals"), F.max("best").alias("best"))
    )


def resolve_overlaps(
    intervals: DataFrame, key: str, state_cols: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return each key's maximal contiguous periods, `valid_from` to `valid_to`, in which `state_cols` are constant.

    Where intervals overlap, the state comes from the one that sorts highest by the `precedence` columns, which
    must uniquely identify the intervals. States are compared with null-safe equality.
    """
    candidates = intervals.where(_IS_NON_EMPTY).withColumn(
        "bid", struct(*precedence, struct(*state_cols).alias("state"))
    )
    candidates = materialize(
        candidates.select(key, "start_timestamp", "end_timestamp", "bid").dropna(),
        "stated-intervals",
    )
    endpoints = candidates.selectExpr(
        key, "explode(array(start_timestamp, end_timestamp)) AS valid_from"
    ).distinct()
    covered = find_covering_intervals(
        endpoints, candidates, key, "valid_from", "bid"
    ).select(key, "valid_from", "best.state")
    # The state is null at an endpoint where coverage ends.
    states = materialize(endpoints.join(covered, [key, "valid_from"], "left"), "states")
    with_previous = (
        OrderedGroups.of(states, [key], ["valid_from"])
        .scan(before=lag(struct("state")))
        .to_frame()
    )
    changes = materialize(
        with_previous.where("NOT state <=> before.state").drop("before"),
        "state-changes",
    )
    periods = (
        OrderedGroups.of(changes, [key], ["valid_from"])
        .scan(valid_to=lead("valid_from"))
        .to_frame()
    )
    return periods.where("state IS NOT NULL").select(
        key, "valid_from", "valid_to", "state.*"
    )


def with_period_start(
    rows: DataFrame, periods: DataFrame, key: str, instant: str, identity: str
) -> DataFrame:
    """Add the `valid_from` of the period that matches each row's `key` and contains its `instant`, or null if none.

    A key's periods must not overlap, and `identity` must uniquely identify each row. The rows are shuffled once.
    """
    keyed_periods = periods.dropna(subset=key)
    period_starts = keyed_periods.selectExpr(
        key, f"valid_from AS {instant}", "struct(valid_from, valid_to) AS _opens"
    )
    # A period start sorts before rows at the same instant because its `identity` is null.
    events = OrderedGroups.of(
        rows.unionByName(period_starts, allowMissingColumns=True),
        [key],
        [instant, identity],
    )
    with_period = (
        events.scan(_period=running_max("_opens")).to_frame().where("_opens IS NULL")
    )
    valid_from = when(col(instant) < col("_period.valid_to"), col("_period.valid_from"))
    return with_period.withColumn("valid_from", valid_from).drop("_opens", "_period")


def _explode_rank_nodes(rows: DataFrame) -> DataFrame:
    """Emit one row per node containing `rank`. Skip node 0, which no range fully covers because ranks start at 1."""
    return _explode_tree_levels(rows, "rank").withColumn(
        "node", expr("shiftright(rank, level)")
    )


def _explode_range_nodes(rows: DataFrame) -> DataFrame:
    """Emit one row per node in the segment tree decomposition of `first_rank` to `last_rank`.

    Sibling nodes that are both fully inside the range are represented by their parent. At each level, that leaves
    the first contained node if it is a right child and the last if it is a left child.
    """
    node_ranges = _explode_tree_levels(
        rows.where("first_rank <= last_rank"), "last_rank - first_rank + 1"
    ).selectExpr(
        "*",
        "shiftright(first_rank - 1, level) + 1 AS first_node",
        "shiftright(last_rank + 1, level) - 1 AS last_node",
    )
    boundary_nodes_expr = "stack(2, if(first_node % 2 = 1, first_node, NULL), if(last_node % 2 = 0, last_node, NULL)) AS node"
    return (
        node_ranges.where("first_node <= last_node")
        .selectExpr("*", boundary_nodes_expr)
        .where("node IS NOT NULL")
    )


def _explode_tree_levels(rows: DataFrame, width_expr: str) -> DataFrame:
    """Emit one row per tree `level` whose nodes span at most `width_expr` ranks."""
    return rows.withColumn(
        "level", expr(f"explode(sequence(0, length(bin({width_expr})) - 1))")
    )
