"""Build the double-entry accounting journal from ledger lines and claim payments."""

import logging

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    when,
)

from bordereau.functions.dates import DEFAULT_ZONE, month_label, month_number
from bordereau.functions.money import TOTAL, total_or_zero
from bordereau.operators.joins import HotKeys, lookup
from bordereau.sources.files import replace_parquet
from bordereau.sources.mart import Mart
from bordereau.sources.run_log import RunLog
from bordereau.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_tables,
)

logger = logging.getLogger(__name__)


class JournalError(RuntimeError):
    """Raised when the written journal does not balance or does not reconcile with the source entry count."""


def general_ledger_journal(
    mart: Mart, output: str, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Write the journal to `output/lines/month=<yyyy-MM>`, validate the written data and return its trial balance.

    Ledger lines are posted to `receivable` or `commission_payable` against the account named by their type. Claim
    payments are posted to `claims` against `cash`. Each journal line records its `source` table and `source_key`.
    Entries missing an amount, month, currency or counter account are written to `output/quarantine` with the reason.
    A rerun overwrites both outputs, and a run is marked as finished only after validation passes.
    """
    with RunLog(mart.spark, output).run():
        with temporary_tables():
            entries_df = materialize(_build_entries(mart, tz), "journal-entries")
            quarantine_metrics = Observation()
            invalid_df = entries_df.where("quarantine_reason != ''").hint("rebalance")
            replace_parquet(
                invalid_df.observe(quarantine_metrics, count("*").alias("entries")),
                f"{output}/quarantine",
            )
            double_entry_expr = "stack(2, account, amount, counter_account, -amount) AS (account, amount)"
            valid_df = entries_df.where("quarantine_reason = ''")
            lines = valid_df.selectExpr(
                "month", "source", "source_key", "currency", double_entry_expr
            )
            journal_df = replace_parquet(lines, f"{output}/lines", divided_by="month")

        totals_df = journal_df.groupBy("month", "currency", "account").agg(
            total_or_zero(greatest("amount", lit(0))).alias("debit"),
            total_or_zero(-least("amount", lit(0))).alias("credit"),
            count("*").alias("lines"),
        )
        totals_df, journal_metrics = materialize_with_metrics(
            totals_df, "trial-balance", lines=F.sum("lines")
        )
        _validate_journal(
            mart,
            totals_df,
            journal_metrics["lines"] or 0,
            quarantine_metrics.get["entries"],
        )
    # Window partitions stay small: each account has one row per month.
    running_balance = F.sum(expr("debit - credit")).over(
        Window.partitionBy("currency", "account").orderBy("month")
    )
    return totals_df.drop("lines").withColumn("balance", running_balance.cast(TOTAL))


def _build_entries(mart: Mart, tz: str) -> DataFrame:
    """Return one row per ledger line and claim payment. `quarantine_reason` is empty for valid entries."""
    postings_df = mart["financial_transaction"].selectExpr(
        "'financial_transaction' AS source",
        "string(id) AS source_key",
        "policy_locator",
        "posted_timestamp AS booked",
        "amount",
        "if(type = 'commission', 'commission_payable', 'receivable') AS account",
        "type AS counter_account",
    )
    # A sub-claim can belong to several claims; the policy of the lowest claim locator determines the currency.
    first_claim_policy = min_by("policy_locator", "claim_locator").alias(
        "policy_locator"
    )
    policies_df = (
        mart.claim_lines().groupBy("sub_claim_locator").agg(first_claim_policy)
    )
    payments_df = lookup(
        mart["claim_payable"],
        policies_df,
        "sub_claim_locator",
        "left",
        spread_by="locator",
    ).selectExpr(
        "'claim_payable'",
        "locator",
        "policy_locator",
        "created_timestamp",
        "amount",
        "'claims'",
        "'cash'",
    )
    required_columns = ("amount", "month", "currency", "counter_account")
    quarantine_reasons = (
        when(col(name).isNull(), f"no {name.replace('_', ' ')}")
        for name in required_columns
    )
    return (
        HotKeys.find(postings_df, ["policy_locator"], spread_by="source_key")
        .join(
            postings_df.union(payments_df),
            mart.keyed("policy", "currency"),
            "policy_locator",
            "left",
        )
        .withColumn("month", month_label(month_number("booked", tz)))
        .withColumn("quarantine_reason", concat_ws("; ", *quarantine_reasons))
        .select(
            "source", "source_key", "account", *required_columns, "quarantine_reason"
        )
    )


def _validate_journal(
    mart: Mart, totals_df: DataFrame, lines: int, quarantined_count: int
) -> None:
    entry_count = mart["financial_transaction"].count() + mart["claim_payable"].count()
    if lines != 2 * (entry_count - quarantined_count):
        raise JournalError(
            f"{entry_count} entries gave {lines} lines and {quarantined_count} quarantined entries"
        )
    imbalance_df = totals_df.groupBy("month", "currency").agg(
        expr("sum(debit - credit) AS gap")
    )
    if unbalanced := imbalance_df.where("gap != 0").first():
        raise JournalError(
            f"debits exceed credits by {unbalanced.gap} {unbalanced.currency} in {unbalanced.month}"
        )
    logger.info(
        "booked %d entries and quarantined %d",
        entry_count - quarantined_count,
        quarantined_count,
    )
