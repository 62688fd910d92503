"""Paid loss reports: loss ratios, largest claims and losses ceded to the reinsurer.

Paid amounts are signed, so a reversal offsets the original payment. Discarded claims are always excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, least, lit, struct

from bordereau.functions.dates import DEFAULT_ZONE, month_label, month_number
from bordereau.functions.money import TOTAL, earned_premium_booked, total, total_or_zero
from bordereau.operators.joins import lookup
from bordereau.operators.latest import top_n_per_group
from bordereau.plans.books import BOOK_KEYS, policy_books
from bordereau.plans.earned import earning_segments
from bordereau.sources.mart import Mart
from bordereau.sources.scratch import materialize


def paid_per_sub_claim(payables: DataFrame, *extra_keys: Column) -> DataFrame:
    """Sum payables into a net `paid` amount, grouped by sub-claim and any `extra_keys`."""
    return payables.groupBy("sub_claim_locator", *extra_keys).agg(
        F.sum("amount").alias("paid")
    )


def loss_ratio(mart: Mart, as_of: int, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Compute the ratio of claims paid to premium earned before `as_of`, per product, currency and peril name."""
    keys = ["policy_locator", "peril_locator"]
    earned = (
        earning_segments(mart, as_of)
        .groupBy(*keys)
        .agg(total(earned_premium_booked(as_of, tz)).alias("earned"))
    )
    payables = mart["claim_payable"].where(col("created_timestamp") < as_of)
    paid = lookup(
        _non_discarded_claim_lines(mart),
        paid_per_sub_claim(payables),
        "sub_claim_locator",
    ).select(*keys, "paid")
    return (
        earned.unionByName(paid, allowMissingColumns=True)
        .transform(lookup, mart.keyed("peril", "name AS peril_name"), "peril_locator")
        .transform(lookup, policy_books(mart), "policy_locator")
        .groupBy(*BOOK_KEYS, "peril_name")
        .agg(
            total_or_zero("earned").alias("earned_premium"),
            total_or_zero("paid").alias("claims_paid"),
        )
        .withColumn(
            "loss_ratio",
            expr("try_divide(double(claims_paid), double(earned_premium))"),
        )
    )


def largest_claims(mart: Mart, limit: int = 10) -> DataFrame:
    """Return the top `limit` claims by positive net paid per product and currency, with their share of the group total."""
    costs = (
        lookup(
            _non_discarded_claim_lines(mart),
            paid_per_sub_claim(mart["claim_payable"]),
            "sub_claim_locator",
        )
        .transform(lookup, policy_books(mart), "policy_locator")
        .groupBy("claim_locator", "policy_locator", *BOOK_KEYS)
        .agg(total("paid").alias("net_paid"))
        .where("net_paid > 0")
        .withColumn("book", struct(*BOOK_KEYS))
        .transform(materialize, "claim-costs")
    )
    return (
        top_n_per_group(costs, ["book"], [desc("net_paid"), "claim_locator"], limit)
        .join(costs.groupBy("book").agg(F.sum("net_paid").alias("book_paid")), "book")
        .withColumn("share", expr("double(net_paid) / double(book_paid)"))
        .select(
            *BOOK_KEYS,
            "position",
            "claim_locator",
            "policy_locator",
            "net_paid",
            "share"
        )
    )


def ceded_losses(
    mart: Mart, retention: int, limit: int, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute the non-zero monthly changes in each claim's ceded loss under an excess-of-loss treaty.

    The reinsurer covers up to `limit` of a claim's payments in excess of `retention`, including expenses. Both are
    in the policy's currency. A reversal within the layer reduces `ceded`, which can be negative.
    """
    if retention < 0 or limit <= 0:
        raise ValueError(
            "the retention must not be negative, and the limit must be positive"
        )

    def apply_layer(amount: Column) -> Column:
        return least(greatest(amount - retention, lit(0)), lit(limit)).cast(TOTAL)

    payables = mart["claim_payable"].where("created_timestamp IS NOT NULL")
    monthly_paid = paid_per_sub_claim(
        payables, month_number("created_timestamp", tz).alias("month")
    )
    claim_window = Window.partitionBy("claim_locator").orderBy("month")
    paid_to_date = col("paid_to_date")
    return (
        lookup(_non_discarded_claim_lines(mart), monthly_paid, "sub_claim_locator")
        .groupBy("claim_locator", "policy_locator", "month")
        .agg(total_or_zero("paid").alias("paid"))
        .withColumn("paid_to_date", F.sum("paid").over(claim_window).cast(TOTAL))
        .withColumn(
            "ceded",
            (apply_layer(paid_to_date) - apply_layer(paid_to_date - col("paid"))).cast(
                TOTAL
            ),
        )
        .where("ceded != 0")
        .transform(lookup, policy_books(mart), "policy_locator")
        .withColumns(
            {"month": month_label("month"), "ceded_to_date": apply_layer(paid_to_date)}
        )
        .select(
            *BOOK_KEYS,
            "month",
            "policy_locator",
            "claim_locator",
            "paid",
            "paid_to_date",
            "ceded",
            "ceded_to_date"
        )
    )


def _non_discarded_claim_lines(mart: Mart) -> DataFrame:
    return mart.claim_lines().where("discarded = false")
