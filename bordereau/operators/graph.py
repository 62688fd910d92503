"""Graph walks as repeated joins. Each pass is written to shared storage, so a lost executor costs one pass.

Both walks take a number of passes that is logarithmic in the longest path, and neither gathers a
component in one task. They run their jobs when they are called.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bordereau.operators.joins import lookup
from bordereau.sources.scratch import materialize_with_metrics

# With this many jumps a pass reaches five times as far as the pass before.
_JUMPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Gives every `node` in a two-column table of undirected edges a `component`, named by one member.

    Each pass merges every node into the neighbour with the least hash, which shrinks the graph by a
    constant share on average, whatever its shape (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    merges = []
    edges, remaining = _materialize_and_count(
        edges.toDF("one", "other").dropna(), "edges"
    )
    for seed in count():
        lots = ", ".join(
            f"struct(xxhash64({seed}, {end}), {end} AS node)"
            for end in ("one", "other")
        )
        leaders = (
            edges.selectExpr(
                "explode(array(one, other)) AS node", f"least({lots}) AS lot"
            )
            .groupBy("node")
            .agg(expr("min(lot).node AS leader"))
        )
        merges.append(leaders)
        if remaining:
            edges, remaining = _materialize_and_count(
                _contract_edges(edges, leaders), "edges"
            )
        if not remaining:
            break

    components = merges.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(merges):
        merged = lookup(
            leaders, components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = merged.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.transform(lookup, leaders.toDF("one", "one_leader"), "one")
        .transform(lookup, leaders.toDF("other", "other_leader"), "other")
        .where("one_leader != other_leader")
        .selectExpr(
            "least(one_leader, other_leader) AS one",
            "greatest(one_leader, other_leader) AS other",
        )
        .distinct()
    )


def find_roots(links: DataFrame) -> DataFrame:
    """Follows a two-column table of (node, parent) links upwards, giving `node, root, depth`.

    A node has at most one link, and a root has none. `root` and `depth` are null for a node on or below a
    cycle. Each node jumps to wherever its ancestor has got to, so the reach multiplies with every pass.
    A pass that brings no node to a root shows that only cycles are left.
    """
    start = links.toDF("node", "ancestor").selectExpr(
        "*", "1L AS depth", "false AS arrived"
    )
    walking, still_walking = _materialize_and_count(start, "ancestors")
    finished = walking.limit(0)
    while still_walking:
        ahead = walking.unionByName(finished).toDF(
            "ancestor", "next_ancestor", "next_depth", "next_arrived"
        )
        for _ in range(_JUMPS_PER_PASS):
            walking = lookup(walking, ahead, "ancestor", "left").selectExpr(
                "node",
                "coalesce(next_ancestor, ancestor) AS ancestor",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_arrived, true) AS arrived",
            )
        walked_before = still_walking
        jumped, still_walking = _materialize_and_count(
            walking, "ancestors", "NOT arrived"
        )
        finished = finished.unionByName(jumped.where("arrived"))
        walking = jumped.where("NOT arrived")
        if still_walking == walked_before:
            break
    return finished.unionByName(walking).selectExpr(
        "node",
        "if(arrived, ancestor, NULL) AS root",
        "if(arrived, depth, NULL) AS depth",
    )


def _materialize_and_count(
    rows: DataFrame, purpose: str, counted: str = "true"
) -> tuple[DataFrame, int]:
    """Ends a pass: the rows as a stored table, and for how many of them `counted` holds."""
    table, measured = materialize_with_metrics(
        rows, purpose, rows_left=expr(f"count_if({counted})")
    )
    return table, measured["rows_left"]
