"""Skew-tolerant window functions: running aggregates, row numbers, lag and lead over groups of any size.

A Spark window sorts a whole group in one task, and one group policy can account for a third of the ledger.
`OrderedGroups` detects such groups by sampling and range-partitions them into blocks. Each block uses a
regular window, and a table with one summary row per block then carries aggregates and lag/lead values across
block boundaries. Sampling only determines the boundaries, so the result is exact. If there are no large
groups, nothing is split and the plan is a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from bordereau.functions.columns import Operand, as_column

MIN_BLOCK_ROWS_SETTING = "spark.bordereau.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 50_000

# These cap the sample, the boundary list and the broadcast of block summaries, regardless of input size.
MAX_BLOCKS = 20_000
SAMPLES_PER_BLOCK = 20

# Blocks are hash-partitioned, so many per task are needed to balance the load.
_BLOCKS_PER_TASK = 16

_BLOCK_COLUMN = "_block"


def min_block_rows(spark: SparkSession) -> int:
    """Return the configured minimum block size in rows. Splitting fewer rows is not worth an extra stage."""
    return max(
        int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(DEFAULT_MIN_BLOCK_ROWS))), 1
    )


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so that it can be evaluated block by block."""

    within_block: Callable[[WindowSpec], Column]
    summarize_block: Callable[[Column], Column]
    across_blocks: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_scan(
    value: Operand,
    aggregate: Callable,
    combine: Callable,
    frame: Callable = _frame_through_current_row,
) -> Scan:
    return Scan(
        within_block=lambda window: aggregate(as_column(value)).over(frame(window)),
        summarize_block=lambda sort_key: aggregate(as_column(value)),
        across_blocks=lambda summary, window: aggregate(summary).over(
            _frame_before_current_row(window)
        ),
        combine=combine,
    )


def running_sum(value: Operand) -> Scan:
    """Compute the cumulative sum through the current row, treating null as 0."""
    value_or_zero = coalesce(as_column(value), lit(0))
    return _cumulative_scan(
        value_or_zero,
        F.sum,
        lambda local_sum, carry: local_sum + coalesce(carry, lit(0)),
    )


def row_number() -> Scan:
    """Compute the 1-based row number within the group, as a BIGINT."""
    return running_sum(1)


def running_max(value: Operand) -> Scan:
    """Compute the maximum non-null value up to and including the current row."""
    return _cumulative_scan(value, F.max, greatest)


def running_min(value: Operand) -> Scan:
    """Compute the minimum non-null value up to and including the current row."""
    return _cumulative_scan(value, F.min, least)


def max_before(value: Operand) -> Scan:
    """Compute the maximum non-null value over the preceding rows."""
    return _cumulative_scan(value, F.max, greatest, _frame_before_current_row)


def lag(value: Column | str) -> Scan:
    """Get the previous row's value, or null for the first row. Wrap nullable values in a struct."""
    return _offset_scan(value, F.lag, max_by)


def lead(value: Column | str) -> Scan:
    """Get the next row's value, or null for the last row. Wrap nullable values in a struct."""
    return _offset_scan(value, F.lead, min_by)


def _offset_scan(
    value: Column | str, offset_fn: Callable, boundary_agg: Callable
) -> Scan:
    return Scan(
        within_block=lambda window: offset_fn(value).over(window),
        summarize_block=lambda sort_key: boundary_agg(value, sort_key),
        across_blocks=lambda summary, window: offset_fn(summary).over(window),
        combine=coalesce,
    )


@dataclass(frozen=True)
class _BlockBoundaries:
    """Split points for large groups, stored as ascending JSON-encoded values of the sort key `place`."""

    in_large_group: Column
    place: Column
    place_type: DataType
    places: list[str]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> _BlockBoundaries | None:
        """Choose block boundaries from a sample. Return None if no group would fill two blocks."""
        spark, row_count = df.sparkSession, df.count()
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        block_size = max(
            min_block_rows(spark),
            math.ceil(row_count / min(_BLOCKS_PER_TASK * num_tasks, MAX_BLOCKS)),
        )
        if row_count < 2 * block_size:
            return None

        # Groups are identified by hash here. A collision only causes a small group to be split unnecessarily.
        group_hash = xxhash64(*keys)
        sort_key = struct(group_hash.alias("_group"), *order_by)
        stride = min(SAMPLES_PER_BLOCK, block_size)
        sample = (
            df.select(*keys, *order_by)
            .sample(stride / block_size, seed=1)
            .select(sort_key.alias("place"))
        )
        group_window = Window.partitionBy("place._group")
        boundaries, large_groups = (
            sample.withColumn(
                "rank", F.row_number().over(group_window.orderBy("place"))
            )
            .withColumn("size", count("*").over(group_window))
            .where(f"size >= {2 * stride} AND rank % {stride} = 0")
            .selectExpr(
                "transform(sort_array(collect_list(place)), cut -> to_json(cut))",
                "collect_set(place._group)",
            )
            .first()
        )
        return (
            cls(
                group_hash.isin(large_groups),
                sort_key,
                sample.schema["place"].dataType,
                boundaries,
            )
            if boundaries
            else None
        )

    def number_blocks(self, df: DataFrame) -> DataFrame:
        """Add the block index: the number of boundaries at or before the row, or null outside the large groups.

        Uses a binary search that resolves one bit per projection, which keeps it in Spark's generated code.
        """
        df = df.withColumn(_BLOCK_COLUMN, when(self.in_large_group, 0))
        for bit in reversed(range(len(self.places).bit_length())):
            midpoints = ",".join(self.places[2**bit - 1 :: 2 ** (bit + 1)])
            midpoint = get(
                from_json(lit(f"[{midpoints}]"), ArrayType(self.place_type)),
                _BLOCK_COLUMN,
            )
            df = df.withColumn(
                _BLOCK_COLUMN,
                2 * col(_BLOCK_COLUMN) + when(midpoint <= self.place, 1).otherwise(0),
            )
        return df


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`. Successive scans share one shuffle.

    The sort columns must uniquely identify each row within its group.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: _BlockBoundaries | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sample_from: DataFrame | None = None,
    ) -> OrderedGroups:
        """Create ordered groups, detecting large ones with an eager count and a sample of the key and sort columns.

        If `df` is expensive to compute, pass a cheaper DataFrame with a similar distribution as `sample_from`.
        """
        boundaries = _BlockBoundaries.find(
            df if sample_from is None else sample_from, keys, order_by
        )
        return cls(
            boundaries.number_blocks(df) if boundaries else df,
            keys,
            order_by,
            boundaries,
        )

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter the rows by `condition`. Subsequent scans see only the matching rows."""
        return replace(self, rows=self.rows.where(condition))

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Evaluate each scan and add its result as a column named after the keyword."""
        partition_cols = [*self.keys, _BLOCK_COLUMN] if self.cuts else self.keys
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        windowed = self.rows.withColumns(
            {name: scan.within_block(window) for name, scan in scans.items()}
        )
        return replace(
            self,
            rows=self._carry_across_blocks(windowed, scans) if self.cuts else windowed,
        )

    def rank(self, output_col: str) -> OrderedGroups:
        """Add the 1-based rank within the group by the first sort column, as a BIGINT. Ties behave as in SQL RANK."""
        value = struct(self.order[0])
        numbered = self.scan(_position=row_number(), _value_before=lag(value))
        first_peer_position = when(
            ~col("_value_before").eqNullSafe(value), col("_position")
        )
        ranked = numbered.scan(**{output_col: running_max(first_peer_position)})
        return replace(ranked, rows=ranked.rows.drop("_position", "_value_before"))

    def to_frame(self) -> DataFrame:
        """Return the rows as a DataFrame, including the columns added by scans."""
        return self.rows.drop(_BLOCK_COLUMN)

    def _carry_across_blocks(
        self, windowed: DataFrame, scans: dict[str, Scan]
    ) -> DataFrame:
        sort_key = struct(*self.order)
        block_id = struct(*self.keys, _BLOCK_COLUMN)
        block_window = Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)
        carry_cols = (
            scan.across_blocks(col(name), block_window).alias(name)
            for name, scan in scans.items()
        )
        block_carries = (
            self.rows.where(self.cuts.in_large_group)
            .groupBy(*self.keys, _BLOCK_COLUMN)
            .agg(
                *(
                    scan.summarize_block(sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
            .select(block_id.alias("_block_id"), struct(*carry_cols).alias("_carry"))
        )
        join_key = when(col(_BLOCK_COLUMN).isNotNull(), block_id)
        # Safe to broadcast: there is one row per block, and MAX_BLOCKS limits the block count.
        return (
            windowed.join(
                broadcast(block_carries), join_key == col("_block_id"), "left"
            )
            .withColumns(
                {
                    name: scan.combine(col(name), col("_carry")[name])
                    for name, scan in scans.items()
                }
            )
            .drop("_block_id", "_carry")
        )
