"""Earned premium: the portion of written premium that corresponds to elapsed days of coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when

from bordereau.functions.dates import DEFAULT_ZONE, Months, instant_or_now, month_label
from bordereau.functions.money import (
    TOTAL,
    earned_premium_booked,
    earned_premium_unrounded,
    total_or_zero,
)
from bordereau.functions.validity import is_issued, is_issued_and_current_at, is_current
from bordereau.operators.joins import balanced_lookup, lookup
from bordereau.operators.periods import totals_by_period
from bordereau.plans.books import BOOK_KEYS, policy_books
from bordereau.sources.mart import Mart


def earning_segments(mart: Mart, as_of: int) -> DataFrame:
    """Return the peril segments that started before `as_of` and were issued and current at that time."""
    return mart["peril_characteristics"].where(
        is_issued_and_current_at(as_of) & (col("start_timestamp") < as_of)
    )


def earned_premium(
    mart: Mart, as_of: int | None = None, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute unrounded premium earned per policy and peril by `as_of` (default: now), as known at that time."""
    as_of = instant_or_now(as_of)
    return (
        earning_segments(mart, as_of)
        .groupBy("policy_locator", "peril_locator")
        .agg(F.sum(earned_premium_unrounded(as_of, tz)).alias("earned_premium"))
        .transform(lookup, mart.keyed("policy"), "policy_locator")
    )


def earned_premium_restated(
    mart: Mart, as_of: int, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the perils whose earned premium at `as_of` was restated by later, backdated changes."""
    in_reported = is_issued_and_current_at(as_of)
    in_restated = is_current()
    return (
        mart["peril_characteristics"]
        .where(
            is_issued() & (col("start_timestamp") < as_of) & (in_reported | in_restated)
        )
        .withColumn("share", earned_premium_booked(as_of, tz))
        .groupBy("policy_locator", "peril_locator")
        .agg(
            total_or_zero(when(in_reported, col("share"))).alias("as_reported"),
            total_or_zero(when(in_restated, col("share"))).alias("restated"),
        )
        .where("restated != as_reported")
        .withColumn("difference", expr(f"CAST(restated - as_reported AS {TOTAL})"))
        .transform(lookup, mart.keyed("policy"), "policy_locator")
    )


def earned_premium_monthly(mart: Mart, months: Months) -> DataFrame:
    """Compute cumulative and monthly earned premium per product and currency, as known at each month end.

    A segment is prorated only at the month ends within its term. It is fully earned at the next month end and
    stays so until it is replaced, so no rows need to be generated for later months.
    """
    policies = policy_books(mart)
    sentinel_month = lit(months.last + 1)
    # In month numbers: a segment is included at the month ends in [counts_from, counts_until), and `settles` is the
    # last at which its earned amount changes. Each amount is added in its month and subtracted at `holds_until`.
    earned_amounts = (
        mart["peril_characteristics"]
        .where(
            (col("issued_timestamp") < months.end)
            & (col("start_timestamp") < months.end)
        )
        .withColumns(
            {
                "counts_from": months.first_closing_after(
                    greatest("issued_timestamp", "start_timestamp")
                ),
                "counts_until": coalesce(
                    months.first_closing_from("replaced_timestamp"), sentinel_month
                ),
                "ended_by": months.first_closing_from("end_timestamp"),
            }
        )
        .where("counts_from < counts_until")
        .transform(
            balanced_lookup,
            policies,
            "policy_locator",
            "locator",
            like=mart["peril_characteristics"],
        )
        .withColumn(
            "settles", expr("least(greatest(ended_by, counts_from), counts_until - 1)")
        )
        .withColumn("month", expr("explode(sequence(counts_from, settles))"))
        .withColumn("close", months.close("month"))
        .groupBy(
            *BOOK_KEYS,
            "month",
            expr("if(month = settles, counts_until, month + 1) AS holds_until"),
        )
        .agg(F.sum(earned_premium_booked("close", months.tz)).alias("share"))
    )
    deltas = earned_amounts.selectExpr(
        *BOOK_KEYS, "stack(2, month, share, holds_until, -share) AS (month, earned)"
    )
    all_books = policies.select(
        *BOOK_KEYS, sentinel_month.alias("month"), lit(0).alias("earned")
    )
    by_month = totals_by_period(
        deltas.unionByName(all_books),
        BOOK_KEYS,
        "month",
        ["earned"],
        months.first,
        months.last,
    )
    return by_month.select(
        month_label("month").alias("month"),
        *BOOK_KEYS,
        col("earned_to_date").cast(TOTAL),
        col("earned").cast(TOTAL).alias("earned_in_month"),
    )
