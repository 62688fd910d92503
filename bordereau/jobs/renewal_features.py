"""Builds point-in-time account features for each renewal, to review renewals and train models without data leakage.

Each event contributes over a time interval, so it becomes two deltas to its account's running totals. One scan in time
order gives the totals at each renewal. Renewals are never joined to events, so a large account costs no more per row.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from bordereau.functions.dates import DAY_MILLIS
from bordereau.functions.money import TOTAL
from bordereau.functions.validity import is_issued
from bordereau.operators.joins import balanced_lookup, lookup
from bordereau.operators.ordered import OrderedGroups, running_sum
from bordereau.sources.mart import Mart
from bordereau.sources.publishing import publishing, read_published, write_table
from bordereau.sources.scratch import materialize, temporary_tables

TABLE = "renewal_features"
FEATURES = {
    "policies": "bigint",
    "premium_posted": TOTAL,
    "claims": "bigint",
    "claims_paid": TOTAL,
    "late_invoices": "bigint",
}

_RENEWAL_COLUMNS = (
    "policy_modification_locator",
    "policy_locator",
    "policyholder_locator",
    "currency",
    "as_of",
)
# JSON encoding distinguishes null from any string, so the account key is never null or ambiguous.
_ACCOUNT_KEY_EXPR = "to_json(if(policyholder_locator IS NULL, array(locator), array(policyholder_locator, currency))) AS account"


def renewal_feature_table(mart: Mart, output: str, days: int = 365) -> DataFrame:
    """Publishes `renewal_features` to `output/renewal_features`, replacing the previous table, and reads it back."""
    with publishing(
        output, TABLE, mart["policy_modification"]
    ) as staging_dir, temporary_tables():
        write_table(renewal_features(mart, days), staging_dir / TABLE)
    return read_published(mart.spark, output, TABLE)


def renewal_features(mart: Mart, days: int = 365) -> DataFrame:
    """Returns one row per issued renewal, with its account's features over the `days` before its issue time, `as_of`.

    An account is a policyholder's policies in one currency, or a single policy without a holder. `policies` counts all
    policies issued before `as_of`. The other features cover what was posted, created or due in the lookback window. An
    invoice is late unless a payment was posted by its due time and was not reversed before `as_of`.
    """
    policies = mart.keyed(
        "policy", "policyholder_locator", "currency", _ACCOUNT_KEY_EXPR
    )
    is_issued_renewal = is_issued() & expr("type = 'renew'")
    renewals = (
        mart.keyed(
            "policy_modification",
            "policy_locator",
            "issued_timestamp AS as_of",
            where=is_issued_renewal,
        )
        .transform(
            balanced_lookup, policies, "policy_locator", "policy_modification_locator"
        )
        .transform(materialize, "renewals")
    )
    renewal_bounds = renewals.groupBy("account").agg(
        F.min("as_of").alias("earliest"), F.max("as_of").alias("latest")
    )
    account_policies = materialize(
        lookup(policies.select("policy_locator", "account"), renewal_bounds, "account"),
        "renewing-policies",
    )
    # Deltas before an account's first renewal are aggregated into one, and those after its last renewal are dropped.
    deltas = (
        balanced_lookup(
            _build_feature_contributions(mart, days),
            account_policies,
            "policy_locator",
            "after",
            like=mart["financial_transaction"],
        )
        .where("after < latest AND coalesce(until >= earliest AND until > after, true)")
        .selectExpr(
            "*",
            "stack(2, if(after < earliest, earliest - 1, after), 1, until, -1) AS (as_of, sign)",
        )
        .where("as_of < latest")
        .groupBy("account", "as_of", lit(True).alias("is_change"))
        .agg(
            *(
                F.sum(col(name) * col("sign")).cast(dtype).alias(name)
                for name, dtype in FEATURES.items()
            )
        )
    )
    timeline = deltas.unionByName(
        renewals.withColumn("is_change", lit(False)), allowMissingColumns=True
    )
    return (
        OrderedGroups.of(
            materialize(timeline, "account-timeline"),
            ["account"],
            ["as_of", "is_change", _RENEWAL_COLUMNS[0]],
        )
        .scan(**{f"{name}_so_far": running_sum(name) for name in FEATURES})
        .to_frame()
        .where("NOT is_change")
        .select(
            *_RENEWAL_COLUMNS,
            *(
                col(f"{name}_so_far").cast(dtype).alias(name)
                for name, dtype in FEATURES.items()
            ),
        )
    )


def _build_feature_contributions(mart: Mart, days: int) -> DataFrame:
    """Returns each policy's feature contributions to renewals in (`after`, `until`]. A null `until` is open-ended."""

    def select_with_lookback(
        df: DataFrame, time_column: str, feature_expr: str, after: str | None = None
    ) -> DataFrame:
        until = f"try_add({time_column}, {days * DAY_MILLIS}L) AS until"
        return df.dropna(subset=time_column).selectExpr(
            "policy_locator", f"{after or time_column} AS after", until, feature_expr
        )

    payables = lookup(mart["claim_payable"], mart.claim_lines(), "sub_claim_locator")
    contributions = [
        mart.keyed("policy", "issued_timestamp AS after", "1 AS policies"),
        select_with_lookback(
            mart["financial_transaction"].where("type = 'premium'"),
            "posted_timestamp",
            "amount AS premium_posted",
        ),
        select_with_lookback(mart["claim"], "created_timestamp", "1 AS claims"),
        select_with_lookback(payables, "created_timestamp", "amount AS claims_paid"),
        select_with_lookback(
            _find_late_invoices(mart),
            "due_timestamp",
            "1 AS late_invoices",
            after="greatest(due_timestamp, bounced)",
        ),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), contributions
    )


def _find_late_invoices(mart: Mart) -> DataFrame:
    """Returns invoices with no unreversed on-time payment. `bounced` is the last reversal of an on-time payment, if any."""
    on_time_payments = (
        lookup(
            mart["invoice_payment"],
            mart.keyed("invoice", "due_timestamp"),
            "invoice_locator",
        )
        .where("posted_timestamp <= due_timestamp")
        .groupBy("invoice_locator")
        .agg(
            expr("any(reverse_timestamp IS NULL) AS stands"),
            F.max("reverse_timestamp").alias("bounced"),
        )
    )
    invoices = mart.keyed("invoice", "policy_locator", "due_timestamp")
    return invoices.join(on_time_payments, "invoice_locator", "left").where(
        "stands IS NOT true"
    )
