"""Reports on incurred claim costs: paid amounts plus outstanding case reserves.

A sub-claim references a loss reserve and an expense reserve. Each reserve version replaces the previous balance, and
versions without an amount or timestamp are ignored. A reserve is counted once per reference.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from bordereau.functions.dates import DAY_MILLIS, Months, month_label
from bordereau.functions.money import TOTAL, total_or_zero
from bordereau.operators.joins import lookup
from bordereau.operators.latest import latest_per_group
from bordereau.operators.ordered import OrderedGroups, lag
from bordereau.operators.periods import totals_by_period
from bordereau.plans.books import BOOK_KEYS, policy_books
from bordereau.sources.mart import Mart

RESERVE_TYPES = ("loss", "expense")
TERMINAL_STATUSES = ("closed", "denied")

_STATE_COLUMNS = ("claim_status", "incident_timestamp")
_UNPIVOT_RESERVES_SQL = "stack(2, 'loss', loss_reserve_id, 'expense', expense_reserve_id) AS (reserve_type, reserve_id)"


def reserve_versions(mart: Mart, before: int) -> DataFrame:
    """Return the reserve versions created prior to `before` that have a reserve ID and an amount."""
    return (
        mart["reserve_version"]
        .where(col("created_timestamp") < before)
        .dropna(subset=["reserve_id", "amount"])
    )


def with_costs(sub_claims: DataFrame, mart: Mart, before: int) -> DataFrame:
    """Add `paid`, `<type>_paid` and `<type>_outstanding` to claim lines, using records created prior to `before`."""
    paid_exprs = (
        f"sum(amount) FILTER (WHERE reserve_type = '{kind}') AS {kind}_paid"
        for kind in RESERVE_TYPES
    )
    payables = mart["claim_payable"].where(col("created_timestamp") < before)
    paid = payables.groupBy("sub_claim_locator").agg(
        F.sum("amount").alias("paid"), *map(expr, paid_exprs)
    )
    balances = latest_per_group(
        reserve_versions(mart, before), ["reserve_id"], ["created_timestamp", "id"]
    )
    enriched = lookup(
        sub_claims, paid, "sub_claim_locator", "left", spread_by="claim_locator"
    )
    for kind in RESERVE_TYPES:
        outstanding = balances.selectExpr(
            f"reserve_id AS {kind}_reserve_id", f"amount AS {kind}_outstanding"
        )
        enriched = lookup(
            enriched,
            outstanding,
            f"{kind}_reserve_id",
            "left",
            spread_by="claim_locator",
        )
    return enriched


def loss_run(mart: Mart, as_of: int) -> DataFrame:
    """Return each non-discarded claim at `as_of` with its latest status and paid, outstanding and incurred amounts.

    Reserves are included regardless of claim status, so an unreleased reserve on a closed claim is still reported.
    """
    amounts = [
        f"{kind}_{state}" for state in ("paid", "outstanding") for kind in RESERVE_TYPES
    ]
    return (
        mart.claim_lines(keep_empty_claims=True)
        .where(~col("discarded") & (col("claim_created_timestamp") <= as_of))
        .transform(with_costs, mart, as_of + 1)
        .groupBy("claim_locator", "policy_locator")
        .agg(*(total_or_zero(amount).alias(amount) for amount in amounts))
        .join(_claim_states_as_of(mart, as_of), "claim_locator", "left")
        .transform(
            lookup,
            mart.keyed("policy", "policyholder_locator", *BOOK_KEYS),
            "policy_locator",
        )
        .withColumn("incurred", expr(" + ".join(amounts)).cast(TOTAL))
        .select(
            "claim_locator",
            "policyholder_locator",
            "policy_locator",
            *BOOK_KEYS,
            *_STATE_COLUMNS,
            *amounts,
            "incurred",
        )
    )


def case_reserve_rollforward(mart: Mart, months: Months) -> DataFrame:
    """Compute monthly case reserve movements for non-discarded claims, per product, currency and reserve type.

    `closing = opening + established + raised - lowered`. A reserve's first version establishes it, and each later
    one raises or lowers it. Movements and reserve references are both pre-aggregated before the join.
    """
    movements = {
        "established": "if(before IS NULL, amount, 0)",
        "raised": "if(amount > before, amount - before, 0)",
        "lowered": "if(amount < before, before - amount, 0)",
        "net": "amount - coalesce(before, 0)",
    }
    prior_period = when(col("created_timestamp") < months.start, months.first - 1)
    monthly_movements = (
        OrderedGroups.of(
            reserve_versions(mart, months.end),
            ["reserve_id"],
            ["created_timestamp", "id"],
        )
        .scan(before=lag("amount"))
        .to_frame()
        .groupBy(
            "reserve_id",
            prior_period.otherwise(
                months.first_closing_after("created_timestamp")
            ).alias("month"),
        )
        .agg(*(expr(f"sum({amount}) AS {name}") for name, amount in movements.items()))
    )
    changes = (
        mart.claim_lines()
        .where("discarded = false")
        .transform(lookup, policy_books(mart), "policy_locator")
        .selectExpr(*BOOK_KEYS, _UNPIVOT_RESERVES_SQL)
        .groupBy(*BOOK_KEYS, "reserve_type", "reserve_id")
        .count()
        .transform(lookup, monthly_movements, "reserve_id")
        .withColumns(
            {name: (col(name) * col("count")).cast(TOTAL) for name in movements}
        )
    )
    by_month = totals_by_period(
        changes,
        [*BOOK_KEYS, "reserve_type"],
        "month",
        list(movements),
        months.first,
        months.last,
    )
    return by_month.select(
        month_label("month").alias("month"),
        *BOOK_KEYS,
        "reserve_type",
        expr("net_to_date - net").cast(TOTAL).alias("opening"),
        *(col(name).cast(TOTAL) for name in ("established", "raised", "lowered")),
        col("net_to_date").cast(TOTAL).alias("closing"),
    )


def stale_reserves(mart: Mart, as_of: int, idle_days: int = 180) -> DataFrame:
    """Flag reserves of non-discarded claims for review, with their balance at `as_of` and the reason.

    A non-zero balance gets the first matching finding: `negative`, `left on a finished claim` (the claim's latest
    status is terminal) or `idle` (not updated for more than `idle_days`). Reserves are deduplicated per claim and type.
    """
    latest_versions = latest_per_group(
        reserve_versions(mart, as_of + 1), ["reserve_id"], ["created_timestamp", "id"]
    )
    balances = latest_versions.selectExpr(
        "reserve_id", "amount AS balance", "created_timestamp AS set_at"
    )
    finding = (
        when(col("balance") < 0, "negative")
        .when(col("claim_status").isin(*TERMINAL_STATUSES), "left on a finished claim")
        .when(col("set_at") < as_of - idle_days * DAY_MILLIS, "idle")
    )
    return (
        mart.claim_lines()
        .where(~col("discarded") & (col("claim_created_timestamp") <= as_of))
        .selectExpr("claim_locator", "policy_locator", _UNPIVOT_RESERVES_SQL)
        .distinct()
        .transform(lookup, balances.where("balance != 0"), "reserve_id")
        .transform(
            lookup,
            _claim_states_as_of(mart, as_of).drop("incident_timestamp"),
            "claim_locator",
            "left",
        )
        .withColumn("finding", finding)
        .where("finding IS NOT NULL")
    )


def reserve_runoff(mart: Mart, start: int, end: int) -> DataFrame:
    """Compute case reserve development from `start` to `end`, per product and currency.

    Covers the claims in `loss_run` at `start`. `development = paid_since + still_outstanding - reserved`,
    so a positive value means the claims were under-reserved.
    """
    cost_templates = (
        "loss_paid + expense_paid AS paid_{0}",
        "loss_outstanding + expense_outstanding AS outstanding_{0}",
    )
    opening = loss_run(mart, start).selectExpr(
        "claim_locator", *BOOK_KEYS, *(sql.format("then") for sql in cost_templates)
    )
    closing = loss_run(mart, end).selectExpr(
        "claim_locator", *(sql.format("now") for sql in cost_templates)
    )
    amounts = {
        "reserved": "outstanding_then",
        "paid_since": "paid_now - paid_then",
        "still_outstanding": "outstanding_now",
        "development": "paid_now - paid_then + outstanding_now - outstanding_then",
    }
    totals = (
        total_or_zero(expr(amount)).alias(name) for name, amount in amounts.items()
    )
    return (
        opening.join(closing, "claim_locator")
        .groupBy(*BOOK_KEYS)
        .agg(count("*").alias("claims"), *totals)
    )


def _claim_states_as_of(mart: Mart, as_of: int) -> DataFrame:
    """Return the status and incident timestamp from each claim's latest version at `as_of`."""
    versions = mart["claim_version"].where(col("created_timestamp") <= as_of)
    return latest_per_group(versions, ["claim_locator"], ["id"]).select(
        "claim_locator", *_STATE_COLUMNS
    )
