"""Presets that run the streaming jobs on an extract directory using `bordereau.sample_parameters`.

Each preset reads its input as a file stream, writes to a new directory in the cluster's shared scratch space,
stops once all available data is processed, and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from bordereau.sample_parameters import AS_OF, HISTORY
from bordereau.sources.extract import read_extract, stream_extract_table
from bordereau.sources.scratch import new_scratch_path
from bordereau.streaming import payments, status, totals


def stream_ledger_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily ledger totals from the stream of postings."""
    postings = stream_extract_table(spark, folder, "financial_transaction")
    return totals.ledger_daily_totals(
        postings, read_extract(spark, folder), new_scratch_path(spark, "totals")
    ).catch_up()


def stream_written_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly written premium from the stream of peril segments."""
    segments = stream_extract_table(spark, folder, "peril_characteristics")
    return totals.written_premium(
        segments, read_extract(spark, folder), new_scratch_path(spark, "written")
    ).catch_up()


def stream_claim_status(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each claim's current status from the stream of claim versions."""
    versions = stream_extract_table(spark, folder, "claim_version")
    return status.claim_status(versions, new_scratch_path(spark, "claims")).catch_up()


def stream_policy_status(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each policy's status on the reporting date from the stream of modifications."""
    modifications = stream_extract_table(spark, folder, "policy_modification")
    return status.policy_status(
        modifications,
        read_extract(spark, folder),
        AS_OF,
        new_scratch_path(spark, "policies"),
    ).catch_up()


def stream_payment_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream of payments."""
    payment_stream = stream_extract_table(spark, folder, "invoice_payment")
    return payments.payment_dedup(
        payment_stream, new_scratch_path(spark, "payments")
    ).catch_up()


def stream_invoice_payment_match(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each invoice's payment state as of the extract cutoff from the invoice and payment streams."""
    invoice_stream, payment_stream = (
        stream_extract_table(spark, folder, table)
        for table in ("invoice", "invoice_payment")
    )
    return payments.invoice_payment_match(
        invoice_stream, payment_stream, new_scratch_path(spark, "matches"), HISTORY.end
    ).catch_up()
