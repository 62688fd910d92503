"""Billing reports: invoices, invoice lines, receivables aging and payment timeliness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when

from bordereau.functions.dates import (
    DAY_MILLIS,
    DEFAULT_ZONE,
    month_label,
    month_number,
)
from bordereau.functions.money import TOTAL, total_or_zero
from bordereau.operators.joins import balanced_lookup, lookup
from bordereau.plans.books import BOOK_KEYS, policy_books
from bordereau.plans.ledger import amounts_by_type
from bordereau.sources.mart import Mart


def invoices_as_of(mart: Mart, as_of: int, unearned_only: bool = False) -> DataFrame:
    """Return invoices created at or before `as_of`, ordered by id.

    With `unearned_only`, keep only invoices that include premium for coverage after `as_of`.
    """
    invoices = mart["invoice"].where(col("created_timestamp") <= as_of)
    if unearned_only:
        unearned = mart["financial_transaction"].where(
            (col("type") == "premium") & (col("end_timestamp") > as_of)
        )
        invoices = invoices.join(
            unearned.selectExpr("invoice_locator AS locator").distinct(), "locator"
        )
    matched_invoices = balanced_lookup(
        invoices, mart.keyed("policy"), "policy_locator", "id", like=mart["invoice"]
    )
    return matched_invoices.orderBy("id").select("locator", "policy_locator")


def policy_invoice_transactions(mart: Mart, policy_locator: str) -> DataFrame:
    """Return a policy's invoiced ledger lines with the invoice's due time and settlement details."""
    settlement_cols = ("due_timestamp", "settlement_status", "settlement_type")
    return (
        mart["financial_transaction"]
        .where(col("policy_locator") == policy_locator)
        .select("type", "amount", "peril_characteristics_locator", "invoice_locator")
        .transform(lookup, mart.keyed("invoice", *settlement_cols), "invoice_locator")
    )


def invoice_premium_transactions(mart: Mart, invoice_locator: str) -> DataFrame:
    """Return an invoice's premium lines with their coverage periods."""
    invoice = mart.keyed(
        "invoice",
        "policy_locator",
        "due_timestamp",
        "created_timestamp",
        where=col("locator") == invoice_locator,
    )
    # Locators are primary keys, so each broadcast holds at most one row.
    invoice_header = mart.keyed("policy", "currency").join(
        broadcast(invoice), "policy_locator"
    )
    return (
        mart["financial_transaction"]
        .where("type = 'premium'")
        .join(broadcast(invoice_header), "invoice_locator")
        .select(
            "amount",
            "currency",
            "start_timestamp",
            "end_timestamp",
            "due_timestamp",
            "created_timestamp",
        )
    )


def invoice_totals(mart: Mart) -> DataFrame:
    """Return every invoice with its lines summed by type, since the mart does not store invoice amounts.

    `amount_due` is the amount billed to the policyholder, which excludes commission.
    """
    amounts = amounts_by_type()
    line_totals = (
        mart["financial_transaction"]
        .groupBy("invoice_locator")
        .agg(
            count("*").alias("lines"),
            *(F.sum(expr).alias(name) for name, expr in amounts.items()),
        )
    )
    invoices = mart.keyed("invoice", "policy_locator", "status", "due_timestamp")
    amount_due_sql = " + ".join(name for name in amounts if name != "commission_amount")
    return (
        invoices.join(line_totals, "invoice_locator", "left")
        .fillna(0, ["lines", *amounts])
        .withColumn("amount_due", F.expr(amount_due_sql).cast(TOTAL))
    )


def receivables_aging(mart: Mart, as_of: int) -> DataFrame:
    """Aggregate the invoices open at `as_of` by product, currency and aging bucket.

    Payments, reversals and voids after `as_of` are ignored. Invoice amounts exclude commission, which the
    policyholder does not owe.
    """
    is_posted = col("posted_timestamp") <= as_of
    is_unreversed = col("reverse_timestamp").isNull() | (
        col("reverse_timestamp") > as_of
    )
    is_voided = (col("status") == "void") & (col("updated_timestamp") <= as_of)
    is_active = (col("created_timestamp") <= as_of) & ~is_voided.eqNullSafe(True)
    paid_invoices = (
        mart["invoice_payment"]
        .where(is_posted & is_unreversed)
        .select("invoice_locator")
        .distinct()
    )
    amounts = (
        mart["financial_transaction"]
        .where(is_posted & F.expr("type IS DISTINCT FROM 'commission'"))
        .groupBy("invoice_locator")
        .agg(F.sum("amount").alias("amount"))
    )
    due_at = col("due_timestamp")
    bucket = when(due_at.isNull(), "no due date").when(due_at >= as_of, "not due")
    for days in (30, 60, 90):
        bucket = bucket.when(
            due_at > as_of - days * DAY_MILLIS, f"{days - 30}-{days - 1}"
        )
    return (
        mart.keyed("invoice", "policy_locator", "due_timestamp", where=is_active)
        .join(paid_invoices, "invoice_locator", "left_anti")
        .join(amounts, "invoice_locator", "left")
        .transform(
            balanced_lookup,
            policy_books(mart),
            "policy_locator",
            "invoice_locator",
            like=mart["invoice"],
        )
        .groupBy(*BOOK_KEYS, bucket.otherwise("90+").alias("bucket"))
        .agg(count("*").alias("invoices"), total_or_zero("amount").alias("amount"))
    )


def payment_timeliness(mart: Mart, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Return paid and late invoice counts and the median and p90 payment delay per product and due month.

    Delays are in whole days and are negative for early payments. The percentiles are exact and are computed from
    a histogram of delays, so no single task has to hold all of a month's invoices.
    """
    group_keys = ["product_name", "due_month"]
    first_payments = (
        mart["invoice_payment"]
        .where("reverse_timestamp IS NULL")
        .groupBy("invoice_locator")
        .agg(F.min("posted_timestamp").alias("paid_at"))
    )
    products = mart.keyed("policy", "product_name")
    delay_histogram = (
        mart.keyed(
            "invoice",
            "policy_locator",
            "due_timestamp",
            where="due_timestamp IS NOT NULL",
        )
        .join(first_payments, "invoice_locator", "left")
        .transform(
            balanced_lookup,
            products,
            "policy_locator",
            "invoice_locator",
            like=mart["invoice"],
        )
        .withColumn("due_month", month_number("due_timestamp", tz))
        .groupBy(
            *group_keys,
            F.expr(f"floor((paid_at - due_timestamp) / {DAY_MILLIS}) AS delay"),
        )
        .agg(
            count("*").alias("invoices"),
            count("paid_at").alias("paid"),
            F.expr("count_if(paid_at > due_timestamp) AS paid_late"),
        )
    )
    month_window = Window.partitionBy(*group_keys)
    return (
        delay_histogram.withColumn(
            "so_far", F.sum("paid").over(month_window.orderBy("delay"))
        )
        .withColumn("in_all", F.sum("paid").over(month_window))
        .groupBy(*group_keys)
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("invoices", "paid", "paid_late")
            ),
            F.expr("min(delay) FILTER (WHERE 2 * so_far >= in_all) AS median_delay"),
            F.expr("min(delay) FILTER (WHERE 10 * so_far >= 9 * in_all) AS p90_delay"),
        )
        .withColumn("due_month", month_label("due_month"))
    )
