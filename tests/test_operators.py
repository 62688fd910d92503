"""Test the shared operators against brute-force results on skewed data (one key has at least a third of the rows)."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from bordereau.operators import ordered
from bordereau.operators.graph import connected_components, find_roots
from bordereau.operators.intervals import (
    assign_spans,
    find_covering_intervals,
    find_overlaps,
)
from bordereau.operators.joins import (
    HotKeys,
    lookup,
    salted_lookup,
    bloom_anti_join,
    with_children,
)
from bordereau.operators.latest import latest_per_group, latest_with_ties
from bordereau.operators.ordered import OrderedGroups
from bordereau.operators.periods import state_periods, totals_by_period
from bordereau.operators.sampling import stratified_sample
from tests.support.compare import create_df, explain_plan, collect_sorted_rows, settings

INTERVALS_SCHEMA = "key string, id long, start_timestamp long, end_timestamp long"


def skewed_key(rng):
    return rng.choice(["hot", "hot", None, f"key-{rng.randrange(30)}"])


def random_intervals(seed, count):
    rng = random.Random(seed)
    starts = [rng.randrange(400) for _ in range(count)]
    return [
        (skewed_key(rng) or "warm", n, ts, ts + rng.choice([-2, 0, 1, 2, 5, 40]))
        for n, ts in enumerate(starts)
    ]


@pytest.mark.parametrize("block_rows", ["2", "40", "1000000"])
def test_scan_matches_sequential_pass_over_sorted_groups(spark, block_rows):
    rng = random.Random(1)
    rows = [
        (
            skewed_key(rng),
            rng.choice([None, 7, 7, rng.randrange(50)]),
            f'é"{n}',
            rng.choice([None, rng.randrange(-9, 99)]),
        )
        for n in range(900)
    ]
    with settings(spark, {ordered.MIN_BLOCK_ROWS_SETTING: block_rows}):
        groups = OrderedGroups.of(
            create_df(spark, "key string, at long, id string, value long", rows),
            ["key"],
            ["at", "id"],
        )
    scanned = groups.scan(
        place=ordered.row_number(),
        total=ordered.running_sum("value"),
        least=ordered.running_min("value"),
        record=ordered.max_before("value"),
        before=ordered.lag("id"),
        after=ordered.lead("id"),
    )
    expected = {}
    for key in {row[0] for row in rows}:
        group = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] is not None, row[1], row[2]),
        )
        ids = [None, *(row[2] for row in group), None]
        for n, row in enumerate(group):
            running_values, prior_values = (
                [other[3] for other in group[:end] if other[3] is not None]
                for end in (n + 1, n)
            )
            expected[row[2]] = (
                n + 1,
                sum(running_values),
                min(running_values, default=None),
                max(prior_values, default=None),
                ids[n],
                ids[n + 2],
            )
    assert (groups.cuts is None) == (block_rows == "1000000")
    assert {row.id: row[4:] for row in scanned.to_frame().collect()} == expected


def test_ties_share_rank_across_block_boundaries(spark, as_on_a_cluster):
    rng = random.Random(7)
    rows = [
        (skewed_key(rng), rng.choice([None, 3, 3, rng.randrange(40)]), n)
        for n in range(600)
    ]
    scores_df = create_df(spark, "key string, score long, id long", rows)
    groups = OrderedGroups.of(scores_df, ["key"], ["score", "id"])
    expected_df = scores_df.selectExpr(
        "id", "rank() OVER (PARTITION BY key ORDER BY score)"
    )
    assert groups.cuts is not None
    assert collect_sorted_rows(
        groups.rank("place").to_frame(), "id", "place"
    ) == collect_sorted_rows(expected_df)


def test_skewed_group_is_split_when_timestamps_are_identical(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS key", "0 AS at", "id"
    )
    with settings(spark, {ordered.MIN_BLOCK_ROWS_SETTING: "2000"}):
        blocks_df = OrderedGroups.of(df, ["key"], ["at", "id"]).rows.drop("at", "id")
    assert (
        blocks_df.groupBy(blocks_df.columns).count().agg(F.max("count")).first()[0]
        < 5_000
    )


@pytest.mark.parametrize("partitions", ["32", "2100"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, partitions):
    df = spark.range(0, 90_000, numPartitions=12).selectExpr(
        "string(if(id % 3 = 0, 0, id % 997)) AS key", "xxhash64(id) AS x"
    )
    key_counts_df = df.groupBy("key").agg(F.count("*").alias("size"))
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.shuffle.partitions": partitions,
    }
    with settings(spark, skew_conf):
        joined_df = (
            lookup(df, key_counts_df, "key")
            .groupBy("key")
            .agg(F.max("size") == F.count("*"), F.max("x"))
        )
        assert all(row[1] for row in joined_df.collect())
        assert "Join(skew=true)" in explain_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_unsalted_lookups_match_plain_join(spark, how):
    df = create_df(spark, "key int, x int", [(1, 1), (1, 2), (2, 3), (None, 4)])
    lookup_df = create_df(spark, "key long, y int", [(1, 5), (1, 6), (3, 7), (None, 8)])
    expected = collect_sorted_rows(df.join(lookup_df, "key", how))
    assert collect_sorted_rows(lookup(df, lookup_df, "key", how)) == expected
    assert (
        collect_sorted_rows(salted_lookup(df, lookup_df, ["key"], [1, 2], "x", how))
        == expected
    )


@pytest.mark.parametrize(
    "key", ["if(id % 100 < 85, NULL, id % 997)", "if(id % 3 = 0, 5, id % 997)"]
)
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_null_and_hot_keys_are_evenly_partitioned_without_aqe(
    spark, as_on_a_cluster, key, how
):
    df = spark.range(30_000).selectExpr(f"string({key}) AS key", "id")
    lookup_df = spark.range(0, 997, 5 if how == "left" else 50).selectExpr(
        "string(id) AS key", "id AS value"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = HotKeys.find(df, ["key"], spread_by="id").join(
            df, lookup_df, "key", how
        )
        partition_sizes = Counter(
            collect_sorted_rows(joined_df.select(spark_partition_id()))
        ).values()
        assert (
            len(partition_sizes) == 8
            and max(partition_sizes) < 1.5 * sum(partition_sizes) / 8
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize("keys", [0, 300])
def test_bloom_anti_join_shuffles_few_rows(spark, as_on_a_cluster, keys):
    left_df = spark.range(30_000).selectExpr("nullif(id, 7) AS key", "id")
    right_df = spark.range(keys).selectExpr(
        "nullif(7 * id, 14) AS their_key", "id % 2 = 0 AS counts"
    )
    expected_df = left_df.join(
        right_df, expr("key = their_key AND counts"), "left_anti"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = bloom_anti_join(
            left_df, right_df, "key", "their_key", col("counts")
        )
        assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
        partition_sizes = result_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes[left_df.rdd.getNumPartitions() :]) < 0.03 * 30_000


def test_with_children_matches_left_join(spark):
    parents_df = create_df(spark, "key long, x int", [(1, 1), (2, 2), (None, 3)])
    children_df = create_df(
        spark, "key long, y int", [(1, 4), (1, 4), (3, 5), (None, 6)]
    )
    assert collect_sorted_rows(
        with_children(parents_df, children_df, ["key"])
    ) == collect_sorted_rows(parents_df.join(children_df, "key", "left"))


def test_latest_ranks_nulls_lowest_and_optionally_keeps_ties(spark):
    log_df = create_df(
        spark,
        "key string, at long, id long",
        [("a", 5, 1), ("a", 5, 2), ("a", None, 3), ("b", None, 4)],
    )
    assert collect_sorted_rows(
        latest_per_group(log_df, ["key"], ["at", "id"]), "id"
    ) == [(2,), (4,)]
    assert collect_sorted_rows(latest_with_ties(log_df, ["key"], "at"), "id") == [
        (1,),
        (2,),
    ]


def test_state_periods_merges_consecutive_equal_states_including_nulls(spark):
    states = [
        (1, None),
        (2, None),
        (3, "lost"),
        (3, "open"),
        (4, "open"),
        (5, None),
        (None, "undated"),
    ]
    log_df = create_df(
        spark,
        "key string, id int, at long, state string",
        [("a", n, *entry) for n, entry in enumerate(states)],
    )
    periods = collect_sorted_rows(
        state_periods(log_df, "key", "at", "state", ["id"]),
        "period_number",
        "state",
        "valid_from",
        "valid_to",
    )
    assert periods == [(1, None, 1, 3), (2, "open", 3, 5), (3, None, 5, None)]


def test_totals_by_period_fills_missing_periods(spark):
    changes_df = create_df(
        spark,
        "key string, day int, n long",
        [("a", 0, 5), ("a", 3, 1), ("a", 3, 1), ("a", 4, None), (None, 9, 7)],
    )
    assert collect_sorted_rows(
        totals_by_period(changes_df, ["key"], "day", ["n"], 2, 4)
    ) == [
        *((None, day, 0, 0) for day in (2, 3, 4)),
        ("a", 2, 0, 5),
        ("a", 3, 2, 7),
        ("a", 4, 0, 7),
    ]


def test_assign_spans_groups_contiguous_intervals(spark, as_on_a_cluster):
    intervals = random_intervals(seed=2, count=150)
    covered_points = {
        (key, ts) for key, _, start, end in intervals for ts in range(start, end)
    }
    expected = {}
    for key, n, start, end in intervals:
        if start < end:
            expected[n] = next(
                ts for ts in range(start, -1, -1) if (key, ts - 1) not in covered_points
            )
    spans_df = assign_spans(
        create_df(spark, INTERVALS_SCHEMA, intervals), ["key"], "id"
    )
    assert dict(collect_sorted_rows(spans_df, "id", "span_start")) == expected


def test_find_overlaps_returns_intersecting_pairs(spark, as_on_a_cluster):
    intervals = random_intervals(seed=3, count=400)
    pairs = combinations(
        sorted(intervals, key=lambda interval: (interval[2], interval[1])), 2
    )
    expected = [
        (a[0], a[1], b[1], b[2], min(a[3], b[3]))
        for a, b in pairs
        if a[0] == b[0] and b[2] < min(a[3], b[3])
    ]
    assert collect_sorted_rows(
        find_overlaps(create_df(spark, INTERVALS_SCHEMA, intervals), "key", "id")
    ) == sorted(expected)


def test_find_covering_intervals_counts_intervals_containing_each_point(
    spark, as_on_a_cluster
):
    intervals = random_intervals(seed=4, count=400)
    rng = random.Random(5)
    points = [(skewed_key(rng), rng.choice([None, *range(420)])) for _ in range(600)]
    ids_by_point = defaultdict(list)
    for key, n, start, end in intervals:
        for ts in range(start, end):
            ids_by_point[key, ts].append(n)
    result_df = find_covering_intervals(
        create_df(spark, "key string, at long", points),
        create_df(spark, INTERVALS_SCHEMA, intervals),
        "key",
        "at",
        "id",
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*point, len(ids), max(ids))
        for point, ids in ids_by_point.items()
        if point in points
    )


def test_connected_components_handles_path_star_and_random_edges(spark):
    rng = random.Random(6)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(201, 350)]
        + [(400, 400), (401, None)]
    )
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)]
    expected_components = {}
    for edge in edges:
        if None not in edge:
            merged = frozenset(edge).union(
                *(expected_components.get(node, ()) for node in edge)
            )
            expected_components |= dict.fromkeys(merged, merged)
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_df(spark, "a long, b long", edges)
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, set(expected_components.values()))
    )


def test_find_roots_handles_deep_chains_wide_trees_and_cycles(spark):
    chain = {n: n - 1 for n in range(1, 140)}
    fan_out = {n: 70 for n in range(200, 300)}
    cyclic = (
        {400: 400, 401: 400}
        | {500 + n: 500 + (n + 1) % 30 for n in range(30)}
        | {600: 510, 601: 600}
    )
    roots_df = find_roots(
        create_df(
            spark, "node long, parent long", list((chain | fan_out | cyclic).items())
        )
    )
    assert collect_sorted_rows(roots_df) == [
        *((node, 0, node) for node in chain),
        *((node, 0, 71) for node in fan_out),
        *((node, None, None) for node in cyclic),
    ]


def test_stratified_sample_is_exact_size_uniform_and_order_independent(spark):
    df = spark.range(20_050).selectExpr(
        "id", "CASE WHEN id >= 20000 THEN 'rare' WHEN id % 4 > 0 THEN 'hot' END AS kind"
    )
    sample = collect_sorted_rows(stratified_sample(df, "kind", "id", 200, seed=1))
    sample_sizes = Counter((kind, stratum_rows) for _, kind, stratum_rows in sample)
    assert sample_sizes == {("hot", 15_000): 200, (None, 5_000): 200, ("rare", 50): 50}
    bucket_counts = Counter((kind, n // 5_000) for n, kind, _ in sample)
    assert len(bucket_counts) == 9 and all(
        20 <= count <= 80 for count in bucket_counts.values()
    )
    assert (
        collect_sorted_rows(
            stratified_sample(df.repartition(5, -col("id")), "kind", "id", 200, seed=1)
        )
        == sample
    )
    assert (
        collect_sorted_rows(stratified_sample(df, "kind", "id", 200, seed=2)) != sample
    )
