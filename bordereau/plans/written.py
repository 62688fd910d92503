"""Written premium reports: contracted premium, whether or not it has been earned or billed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from bordereau.functions.dates import (
    DEFAULT_ZONE,
    YEAR_MILLIS,
    format_date,
    month_label,
    month_number,
    quarter_label,
    quarter_number,
)
from bordereau.functions.money import TOTAL, prorate, total, total_or_zero
from bordereau.functions.validity import (
    in_period,
    is_issued,
    is_issued_and_current,
    is_current,
    is_current_at,
)
from bordereau.operators.joins import lookup
from bordereau.operators.ordered import OrderedGroups, running_sum
from bordereau.plans.books import BOOK_KEYS, policy_books
from bordereau.sources.mart import Mart


def gwp_by_product(mart: Mart, start: int, end: int) -> DataFrame:
    """Return gross written premium per product, summed over the current peril segments issued in the period.

    Currencies are summed without conversion; use `gwp_rollup` for per-currency totals.
    """
    policy_totals = _gwp_per_policy(mart, start, end)
    return policy_totals.groupBy("product_name").agg(
        total("premium").alias("gross_written_premium")
    )


def gwp_by_policy(mart: Mart, start: int, end: int) -> DataFrame:
    """Return gross written premium per policy, on the same basis as `gwp_by_product`."""
    policy_totals = _gwp_per_policy(mart, start, end)
    return policy_totals.selectExpr(
        "policy_locator AS policyLocator", "premium AS gross_written_premium"
    )


def gwp_by_characteristics(mart: Mart, start: int, end: int) -> DataFrame:
    """Return one row per peril segment included in `gwp_by_product`, with product, exposure and peril names."""
    exposure_segments = mart.keyed("exposure_characteristics", "exposure_locator")
    return (
        _segments_written(mart, start, end)
        .transform(lookup, exposure_segments, "exposure_characteristics_locator")
        .transform(
            lookup, mart.keyed("exposure", "name AS exposureName"), "exposure_locator"
        )
        .transform(lookup, mart.keyed("peril", "name AS perilName"), "peril_locator")
        .transform(
            lookup,
            mart.keyed("policy", "product_name AS productName"),
            "policy_locator",
        )
        .withColumnsRenamed(
            {
                "policy_locator": "policyLocator",
                "locator": "perilCharacteristicsLocator",
            }
        )
        .select(
            "premium",
            "productName",
            "policyLocator",
            "exposureName",
            "perilName",
            "perilCharacteristicsLocator",
        )
    )


def gwp_rollup(mart: Mart, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Roll up all gross written premium by currency (`depth` 1), product (2) and issue month (3).

    Each policy has one currency and one product, so flagging its first month counts it exactly
    once in the subtotals and avoids a distinct aggregate.
    """
    policy_window = Window.partitionBy("policy_locator").orderBy("month")
    return (
        mart["peril_characteristics"]
        .where(is_issued_and_current())
        .groupBy("policy_locator", month_number("issued_timestamp", tz).alias("month"))
        .agg(count("*").alias("segments"), F.sum("premium").alias("premium"))
        .withColumn("is_first_month", row_number().over(policy_window) == 1)
        .join(mart.keyed("policy", "currency", "product_name"), "policy_locator")
        .rollup("currency", "product_name", "month")
        .agg(
            expr("3 - bit_count(grouping_id()) AS depth"),
            expr(
                "if(grouping(month) = 0, count(*), count_if(is_first_month)) AS policies"
            ),
            F.sum("segments").alias("segments"),
            total("premium").alias("gross_written_premium"),
        )
        .where("depth > 0")
        .withColumn("issue_month", month_label("month"))
        .select(
            "depth",
            "currency",
            "product_name",
            "issue_month",
            "policies",
            "segments",
            "gross_written_premium",
        )
    )


def written_premium(
    mart: Mart, start: int, end: int, as_of: int, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Return premium and coverage dates per peril for policies issued in `[start, end]`, sorted by policy.

    Includes only segments that had been created and not yet replaced at `as_of`.
    """
    policies = mart.keyed("policy", where=col("issued_timestamp").between(start, end))
    exposures = lookup(
        mart.keyed("exposure", "policy_locator", "name AS exp_name"),
        policies,
        "policy_locator",
    )
    perils = lookup(
        mart.keyed("peril", "exposure_locator", "name AS per_name"),
        exposures,
        "exposure_locator",
    )
    return (
        mart["peril_characteristics"]
        .where((col("created_timestamp") <= as_of) & is_current_at(as_of))
        .select("peril_locator", "start_timestamp", "end_timestamp", "premium")
        .transform(lookup, perils, "peril_locator")
        .groupBy(*perils.columns)
        .agg(
            F.min("start_timestamp").alias("first_start"),
            F.max("end_timestamp").alias("last_end"),
            total("premium").alias("premium"),
        )
        .select(
            col("policy_locator").alias("locator"),
            "exp_name",
            col("exposure_locator").alias("exp_locator"),
            "per_name",
            col("peril_locator").alias("per_locator"),
            format_date("first_start", "yyyy-MM-dd", tz).alias("effective_date"),
            format_date("last_end", "yyyy-MM-dd", tz).alias("expiry_date"),
            "premium",
        )
        .orderBy("locator", "per_locator")
    )


def renewal_rate_change(mart: Mart, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Return the rate change between each peril's expiring and renewal prices, by product, currency and quarter.

    A segment's price is its annualized premium (365 days). A peril is included if a renewal segment starts
    exactly when one of its current segments ends. Later mid-term changes do not affect the renewal price.
    """
    renewals = mart.keyed(
        "policy_modification", "true AS renews", where="type = 'renew'"
    )
    prices = (
        mart["peril_characteristics"]
        .where(
            is_issued()
            & expr(
                "peril_locator IS NOT NULL AND premium > 0 AND start_timestamp < end_timestamp"
            )
        )
        .transform(
            lookup,
            renewals,
            "policy_modification_locator",
            "left",
            spread_by="peril_locator",
        )
        .withColumn(
            "price",
            prorate("premium", YEAR_MILLIS, expr("end_timestamp - start_timestamp")),
        )
        .selectExpr(
            "peril_locator",
            "policy_locator",
            """stack(2,
                     if(replaced_timestamp IS NULL, end_timestamp, NULL), price, NULL,
                     if(renews, start_timestamp, NULL), NULL, price) AS (instant, expiring, renewing)""",
        )
    )
    return (
        prices.where("instant IS NOT NULL")
        .groupBy("peril_locator", "policy_locator", "instant")
        .agg(F.max("expiring").alias("expiring"), F.max("renewing").alias("renewing"))
        .where("expiring IS NOT NULL AND renewing IS NOT NULL")
        .transform(lookup, policy_books(mart), "policy_locator")
        .groupBy(*BOOK_KEYS, quarter_number("instant", tz).alias("quarter"))
        .agg(
            count("*").alias("perils"),
            total("expiring").alias("expiring_price"),
            total("renewing").alias("renewing_price"),
        )
        .withColumn("quarter", quarter_label("quarter"))
        .withColumn(
            "rate_change",
            expr("try_divide(double(renewing_price), double(expiring_price)) - 1"),
        )
    )


def premium_movements(segments: DataFrame) -> DataFrame:
    """Unpivot issued segments into premium movements: `booked` at issue and `released` at replacement, if any."""
    stack_expr = """
        stack(2, issued_timestamp, premium, NULL, replaced_timestamp, NULL, premium)
        AS (movement_timestamp, booked, released)
    """
    return (
        segments.where(is_issued())
        .selectExpr("*", stack_expr)
        .where("movement_timestamp IS NOT NULL")
    )


def written_premium_movements(mart: Mart) -> DataFrame:
    """Return written premium movements per policy and timestamp, with an inclusive running total."""
    movements = premium_movements(
        mart["peril_characteristics"].where("policy_locator IS NOT NULL")
    )
    net_movements = (
        movements.groupBy("policy_locator", "movement_timestamp")
        .agg(
            total_or_zero("booked").alias("booked"),
            total_or_zero("released").alias("released"),
        )
        .withColumn("net_change", expr(f"CAST(booked - released AS {TOTAL})"))
    )
    return (
        OrderedGroups.of(
            net_movements,
            ["policy_locator"],
            ["movement_timestamp"],
            sample_from=movements,
        )
        .scan(written_to_date=running_sum("net_change"))
        .to_frame()
        .withColumn("written_to_date", col("written_to_date").cast(TOTAL))
    )


def _segments_written(mart: Mart, start: int, end: int) -> DataFrame:
    return mart["peril_characteristics"].where(
        is_current() & in_period("issued_timestamp", start, end)
    )


def _gwp_per_policy(mart: Mart, start: int, end: int) -> DataFrame:
    return (
        _segments_written(mart, start, end)
        .groupBy("policy_locator")
        .agg(total("premium").alias("premium"))
        .join(mart.keyed("policy", "product_name"), "policy_locator")
    )
