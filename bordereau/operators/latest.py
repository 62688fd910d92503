"""Latest-record selection for change logs, and top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number

from bordereau.operators.joins import lookup


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `limit` rows per group, sorted by `order_by` and numbered from 1 in `rank_col`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), each task keeps only its local
    top N rows before the shuffle, so group size does not matter.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= limit)


def latest_per_group(
    change_log: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per group by the `order_by` columns, treating null as the lowest value."""
    descending_order = [desc_nulls_last(column) for column in order_by]
    return top_n_per_group(change_log, keys, descending_order, 1, "_position").drop(
        "_position"
    )


def latest_with_ties(
    change_log: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return all rows with the maximum `time_col` in their group. Rows with a null key or time are dropped.

    Uses a join instead of a ranking window so that a large number of ties can be distributed across tasks.
    """
    latest_times = change_log.groupBy(*keys).agg(F.max(time_col).alias(time_col))
    return lookup(change_log, latest_times, [*keys, time_col], "left_semi")
