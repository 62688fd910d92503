"""Conversion of change logs to validity periods, and of sparse changes to gap-filled period totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, struct, when

from bordereau.functions.columns import Operand, as_column
from bordereau.operators.latest import latest_per_group
from bordereau.operators.ordered import OrderedGroups, lead, row_number, lag


def state_periods(
    change_log: DataFrame,
    key: str,
    time_col: str,
    state_col: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Collapse a change log into periods of constant state: `key, state_col, period_number, valid_from, valid_to`.

    Entries with the same key and time are deduplicated, keeping the highest by `tiebreakers`. Null is a valid state.
    Each key's last period has a null `valid_to`. Entries with a null key or time are dropped.
    """
    entries = change_log.dropna(subset=[key, time_col]).withColumnRenamed(
        time_col, "valid_from"
    )
    changes = latest_per_group(entries, [key, "valid_from"], tiebreakers).select(
        key, "valid_from", state_col
    )
    return (
        OrderedGroups.of(changes, [key], ["valid_from"], sample_from=entries)
        .scan(before=lag(struct(state_col)))
        .where(~col("before").eqNullSafe(struct(state_col)))
        .scan(period_number=row_number(), valid_to=lead("valid_from"))
        .to_frame()
        .select(key, state_col, "period_number", "valid_from", "valid_to")
    )


def totals_by_period(
    changes: DataFrame,
    keys: Sequence[str],
    period_col: str,
    measures: Sequence[str],
    first_period: Operand,
    last_period: Operand,
) -> DataFrame:
    """Return one row per group and period from `first_period` to `last_period`, including periods without changes.

    Each measure is summed per period, with its running total in `<measure>_to_date`. Changes before `first_period`
    count towards the running total, and changes after `last_period` only cause their group to appear. Changes are
    aggregated before the window is applied, so each window partition has at most one row per period.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    totals = changes.groupBy(*keys, period_col).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures)
    )
    # Each row covers its own period and the gap after it. A group's first row also covers the periods before it.
    period_ranges = totals.select(
        *keys,
        *measures,
        *(F.sum(name).over(window).alias(f"{name}_to_date") for name in measures),
        col(period_col).alias("_changed"),
        greatest(
            as_column(first_period),
            when(F.row_number().over(window) > 1, col(period_col)),
        ).alias("_from"),
        least(as_column(last_period), F.lead(period_col).over(window) - 1).alias("_to"),
    )
    return period_ranges.withColumn(
        period_col, expr("explode(if(_from <= _to, sequence(_from, _to), NULL))")
    ).selectExpr(
        *keys,
        period_col,
        *(f"if({period_col} = _changed, {name}, 0) AS {name}" for name in measures),
        *(
            f"if({period_col} >= _changed, {name}_to_date, 0) AS {name}_to_date"
            for name in measures
        ),
    )
