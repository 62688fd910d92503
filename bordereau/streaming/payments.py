"""Streaming payment deduplication and invoice-to-payment matching."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from bordereau.functions.dates import instant_or_now
from bordereau.sources.keyed_table import TableSpec
from bordereau.streaming.live_table import LiveTable

_PAYMENTS_SPEC = TableSpec(
    keys={"invoice_locator": "string", "posted_timestamp": "bigint"},
    values={
        "reverse_timestamp": ("bigint", "min(reverse_timestamp)"),
        "deliveries": ("bigint", "sum(deliveries)"),
    },
)
_MATCHES_SPEC = TableSpec(
    keys={"invoice_locator": "string"},
    values={
        "has_invoice": ("boolean", "max(has_invoice)"),
        "policy_locator": ("string", "max(policy_locator)"),
        "due_timestamp": ("bigint", "max(due_timestamp)"),
        "paid_timestamp": ("bigint", "min(paid_timestamp)"),
    },
)


def payment_dedup(payments: DataFrame, output: str) -> LiveTable:
    """Deduplicate payments by invoice and posted timestamp, no matter how often or how late duplicates arrive.

    A duplicate never undoes a reversal. Rows with a null invoice locator or posted timestamp are quarantined.
    """
    has_key = "invoice_locator IS NOT NULL AND posted_timestamp IS NOT NULL"

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.where(has_key).selectExpr("*", "1 AS deliveries")

    def select_invalid_rows(batch_df: DataFrame) -> DataFrame:
        reason_expr = "if(invoice_locator IS NULL, 'no invoice', 'no posted time') AS quarantine_reason"
        return batch_df.where(f"NOT ({has_key})").selectExpr("*", reason_expr)

    return LiveTable(
        payments, output, _PAYMENTS_SPEC, prepare_batch, select_invalid_rows
    )


def invoice_payment_match(
    invoices: DataFrame, payments: DataFrame, output: str, as_of: int | None = None
) -> LiveTable:
    """Classify each invoice as `paid`, `paid late`, `overdue` or `open` based on its first unreversed payment.

    Both streams upsert into the same row, so a payment that arrives before its invoice is retained indefinitely
    and excluded from the result until the invoice arrives. An unpaid invoice is overdue if it was due before
    `as_of`, which defaults to the time of the read.
    """
    invoice_events = invoices.selectExpr(
        "locator AS invoice_locator",
        "true AS has_invoice",
        "policy_locator",
        "due_timestamp",
    )
    unreversed_payments = payments.where("reverse_timestamp IS NULL")
    payment_events = unreversed_payments.selectExpr(
        "invoice_locator", "posted_timestamp AS paid_timestamp"
    )

    def classify_invoices(stored_df: DataFrame) -> DataFrame:
        paid_at = col("paid_timestamp")
        due_at = col("due_timestamp")
        state = (
            when(paid_at > due_at, "paid late")
            .when(paid_at.isNotNull(), "paid")
            .when(due_at < instant_or_now(as_of), "overdue")
            .otherwise("open")
        )
        return (
            stored_df.where("has_invoice")
            .drop("has_invoice")
            .withColumn("state", state)
        )

    events = invoice_events.unionByName(
        payment_events.dropna(), allowMissingColumns=True
    )
    return LiveTable(
        events,
        output,
        _MATCHES_SPEC,
        prepare=lambda batch_df: batch_df,
        present=classify_invoices,
    )
