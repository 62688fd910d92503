"""Ledger listings and totals. Amounts are signed: commissions and refunds are negative."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from bordereau.functions.dates import DEFAULT_ZONE, quarter_label, quarter_number
from bordereau.functions.money import TOTAL, total_or_zero
from bordereau.functions.validity import in_period
from bordereau.operators.joins import balanced_lookup, lookup
from bordereau.operators.ordered import OrderedGroups, row_number, running_sum
from bordereau.plans.books import BOOK_KEYS, policy_books
from bordereau.sources.mart import Mart

LINE_TYPES = ("premium", "tax", "fee", "commission")

_POSTING_COLUMNS = ("id", "amount", "currency", "posted_timestamp", "type")
_POSTING_DIMENSIONS = (
    "policy_locator",
    "product_name",
    "peril_characteristics_locator",
    "peril_name",
    "tax_name",
    "fee_name",
    "commission_recipient",
)


def amounts_by_type() -> dict[str, Column]:
    """Split `amount` into `<type>_amount` columns, with `other_amount` as the fallback. Non-matching columns are null."""
    amount, line_type = col("amount"), col("type")
    known_type_amounts = {
        f"{name}_amount": when(line_type == name, amount) for name in LINE_TYPES
    }
    return known_type_amounts | {
        "other_amount": when(line_type.isin(*LINE_TYPES), None).otherwise(amount)
    }


def financial_transactions(
    mart: Mart, start: int, end: int, invoiced_only: bool = False
) -> DataFrame:
    """Return the ledger lines posted in the period, with their policy's product and currency."""
    lines = mart.posted_lines(start, end)
    if invoiced_only:
        lines = lines.where("invoice_locator IS NOT NULL")
    return balanced_lookup(lines, policy_books(mart), "policy_locator", "id").select(
        *_POSTING_COLUMNS, *_POSTING_DIMENSIONS
    )


def paid_financial_transactions(mart: Mart, start: int, end: int) -> DataFrame:
    """Return the lines of paid invoices, once for each unreversed payment posted in the period.

    An invoice with two payments repeats its lines in full, so `amount` does not sum to cash received.
    Lines without a modification, such as late fees, are excluded.
    """
    paid_invoices = mart.keyed(
        "invoice",
        "created_timestamp AS invoice_created_timestamp",
        "due_timestamp AS invoice_due_timestamp",
        where="status = 'paid'",
    )
    payments = (
        mart["invoice_payment"]
        .where(
            col("reverse_timestamp").isNull()
            & in_period("posted_timestamp", start, end)
        )
        .selectExpr("invoice_locator", "posted_timestamp AS payment_posted_timestamp")
    )
    modifications = mart.keyed("policy_modification", "name AS modification_name")
    peril_segments = mart.keyed(
        "peril_characteristics", "exposure_characteristics_locator"
    )
    exposure_segments = mart.keyed(
        "exposure_characteristics", "exposure_locator AS exposure_id"
    )
    return (
        mart.invoiced_lines(payments, paid_invoices)
        .transform(lookup, modifications, "policy_modification_locator")
        .transform(
            balanced_lookup,
            policy_books(mart),
            "policy_locator",
            "id",
            like=mart["financial_transaction"],
        )
        .transform(
            lookup,
            peril_segments,
            "peril_characteristics_locator",
            "left",
            spread_by="id",
        )
        .transform(
            lookup,
            exposure_segments,
            "exposure_characteristics_locator",
            "left",
            spread_by="id",
        )
        .select(
            *_POSTING_COLUMNS,
            "invoice_locator",
            *_POSTING_DIMENSIONS,
            "invoice_created_timestamp",
            "invoice_due_timestamp",
            "payment_posted_timestamp",
            "exposure_id",
            "modification_name",
        )
    )


def transaction_financial_impact(
    mart: Mart, product: str, start: int, end: int
) -> DataFrame:
    """Sum a product's amounts posted in the period, per policy modification and line type.

    Lines without a modification are grouped into one row per policy, so totals reconcile with `financial_transactions`.
    """
    amounts = amounts_by_type() | {"total_amount": col("amount")}
    policies = mart.keyed("policy", *BOOK_KEYS, where=col("product_name") == product)
    modifications = mart.keyed(
        "policy_modification", "name AS modification_name", "type AS modification_type"
    )
    return (
        mart.posted_lines(start, end)
        .groupBy("policy_locator", "policy_modification_locator")
        .agg(*(total_or_zero(value).alias(name) for name, value in amounts.items()))
        .transform(lookup, policies, "policy_locator")
        .transform(
            lookup,
            modifications,
            "policy_modification_locator",
            "left",
            spread_by="policy_locator",
        )
        .select(*policies.columns, *modifications.columns, *amounts)
    )


def ledger_running_balance(mart: Mart) -> DataFrame:
    """Return posted lines with a line number and running balance per policy, ordered by posted timestamp and ID."""
    ledger = mart["financial_transaction"].select(
        "id", "policy_locator", "posted_timestamp", "amount"
    )
    lines = ledger.where("policy_locator IS NOT NULL AND posted_timestamp IS NOT NULL")
    return (
        # Sample the unfiltered ledger so its row count comes from the Parquet footers, without a column scan.
        OrderedGroups.of(
            lines, ["policy_locator"], ["posted_timestamp", "id"], sample_from=ledger
        )
        .scan(line_number=row_number(), balance=running_sum("amount"))
        .to_frame()
        .withColumn("balance", col("balance").cast(TOTAL))
    )


def tax_and_fee_summary(mart: Mart, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Sum the posted, billed and collected amounts of each tax and fee per quarter and currency."""
    amount = col("amount")
    invoices = mart.keyed(
        "invoice", "true AS is_billed", "status = 'paid' AS is_collected"
    )
    return (
        mart["financial_transaction"]
        .where("type IN ('tax', 'fee') AND posted_timestamp IS NOT NULL")
        .groupBy(
            "policy_locator",
            "invoice_locator",
            quarter_number("posted_timestamp", tz).alias("quarter"),
            "type",
            expr("if(type = 'tax', tax_name, fee_name) AS charge_name"),
        )
        .agg(F.sum(amount).alias("amount"))
        .transform(
            lookup, invoices, "invoice_locator", "left", spread_by="policy_locator"
        )
        .transform(lookup, mart.keyed("policy", "currency"), "policy_locator")
        .groupBy("quarter", "currency", "type", "charge_name")
        .agg(
            total_or_zero(amount).alias("posted_amount"),
            total_or_zero(when(col("is_billed"), amount)).alias("billed_amount"),
            total_or_zero(when(col("is_collected"), amount)).alias("collected_amount"),
        )
        .withColumn("quarter", quarter_label("quarter"))
    )
