"""Equi-joins that handle data skew from hot or null join keys."""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from bordereau.operators.ordered import min_block_rows

# Values outside the top 1,000 each have under 0.1% of the rows and are left to adaptive query execution (AQE).
_MAX_HOT_VALUES = 1_000
_SAMPLES_PER_TASK = 50
# The Bloom filter uses one 64-bit word per key, capped at 8 MB.
_MAX_BLOOM_FILTER_WORDS = 1 << 20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Perform `rows.join(table, on, how)` so that AQE can split partitions where `rows` is skewed on the join key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream reuses the join's partitioning. Joining to an aggregate, or grouping by the key
    afterwards, silently disables this. Joining on the key's hash as well as the key gives the join
    its own partitioning, so adjacent operators cannot prevent the split. The required settings are in
    `session.RECOMMENDED_SETTINGS`. Spark still decides whether either side is small enough to broadcast.

    A left or anti join keeps rows whose first join key is null. Pass a high-cardinality column of `rows` as
    `spread_by` to partition them by that column instead of sending them all to one task.

    If the key is unique on both sides, use a plain join, which can reuse an existing partitioning.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    right_keys = {key: f"_their_{key}" for key in join_keys}
    # Seed the hash so that consecutive joins on the same key do not share a partitioning either.
    seed = zlib.crc32(" ".join(table.columns).encode())
    partition_expr = (
        f"coalesce(string({join_keys[0]}), string({spread_by}))"
        if spread_by
        else f"string({join_keys[0]})"
    )
    hash_condition = f"xxhash64({seed}, {partition_expr}) = xxhash64({seed}, string({right_keys[join_keys[0]]}))"
    condition = " AND ".join(
        [hash_condition, *(f"{left} = {right}" for left, right in right_keys.items())]
    )
    return rows.join(table.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    hot: Sequence,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run `lookup`, salting the `hot` values of the first join key by the `spread_by` column of `rows`.

    Null keys are distributed by the same column. Salting does not rely on AQE, which can miss a hot key whose
    rows compress well. Rows of `table` with a hot value are replicated once per salt.
    """
    if not (hot := [value for value in hot if value is not None]):
        return lookup(rows, table, on, how, spread_by)
    # Salts are hash-partitioned, so several per task are needed to balance the load.
    num_salts = when(col(on[0]).isin(hot), 4 * _get_shuffle_partitions(rows)).otherwise(
        1
    )
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup(salted, replicated, [*on, "_salt"], how, spread_by).drop("_salt")


def balanced_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Detect hot keys in `rows`, or in a cheaper, similarly distributed DataFrame `like`, then run `salted_lookup`.

    Detection is skipped if `table` is within the auto-broadcast threshold, since the join then needs no shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if _is_broadcastable(table):
        return lookup(rows, table, join_keys, how, spread_by)
    hot_keys = HotKeys.find(rows if like is None else like, join_keys[:1], spread_by)
    return salted_lookup(
        rows, table, join_keys, hot_keys.values[join_keys[0]], spread_by, how
    )


def _is_broadcastable(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


@dataclass(frozen=True)
class HotKeys:
    """The values of a table's key columns, including null, that are frequent enough to overload a task."""

    values: Mapping[str, Sequence]
    spread_by: str

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str], spread_by: str) -> HotKeys:
        """Find hot values in the string columns `keys` by eager count and sample. Affects join plans, not results."""
        row_count = rows.count()
        rows_per_task = max(
            min_block_rows(rows.sparkSession), row_count / _get_shuffle_partitions(rows)
        )
        hot_counts = []
        if row_count > rows_per_task:
            fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
            sample = (
                rows.select(*keys)
                .sample(fraction, seed=1)
                .unpivot([], list(keys), "key", "value")
            )
            frequent_values = (
                sample.groupBy("key", "value")
                .count()
                .where(col("count") > fraction * rows_per_task)
            )
            hot_counts = frequent_values.orderBy(desc("count")).take(
                _MAX_HOT_VALUES * len(keys)
            )
        return cls(
            {key: [row.value for row in hot_counts if row.key == key] for key in keys},
            spread_by,
        )

    def join(
        self, rows: DataFrame, table: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        """Join `rows` derived from the sampled table, salting only if `on` has hot values to avoid extra shuffles."""
        if self.values[on]:
            return salted_lookup(
                rows, table, [on], self.values[on], self.spread_by, how
            )
        return rows.join(table, on, how)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bloom_anti_join(
    rows: DataFrame,
    table: DataFrame,
    left_key: str,
    right_key: str,
    condition: Column | bool = True,
) -> DataFrame:
    """Anti-join `rows` to a materialized `table` on two keys of the same type and an additional `condition`.

    Use when few rows match: a Bloom filter on `right_key` lets most skip the shuffle, but `rows` is read twice.
    """
    num_words = min(table.count() + 1, _MAX_BLOOM_FILTER_WORDS)

    def get_bit_position(key: str) -> tuple[Column, Column]:
        key_hash = xxhash64(key)
        return pmod(shiftright(key_hash, 6), num_words).cast("int"), pmod(
            key_hash, 64
        ).cast("int")

    bits = table.select(*get_bit_position(right_key)).toDF("word", "bit")
    bitmasks = bits.groupBy("word").agg(expr("bit_or(shiftleft(1L, bit))")).toArrow()
    words = np.zeros(num_words, np.int64)
    words[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    bloom_filter, (word, bit) = rows.sparkSession.createDataFrame(
        pa.table({"words": [words]})
    ).scalar(), get_bit_position(left_key)
    may_match = getbit(get(bloom_filter, word), bit) == 1
    unmatched = rows.where(may_match).join(
        table, (col(left_key) == col(right_key)) & condition, "left_anti"
    )
    return rows.where(~may_match).union(unmatched)


def with_children(
    parents: DataFrame, children: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform `parents.join(children, on, "left")` when `children` may be skewed on the join key.

    Spark cannot split skewed partitions on the right side of a left join, so the matches come from an inner join.
    """
    unmatched_parents = parents.join(
        children.select(*on).distinct(), list(on), "left_anti"
    )
    return lookup(parents, children, on).unionByName(
        unmatched_parents, allowMissingColumns=True
    )
