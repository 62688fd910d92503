"""Presets that run the batch jobs on an extract folder with the values in `bordereau.sample_parameters`.

Each preset writes to a new folder in the cluster's shared scratch space and returns the job's output.
"""

from pyspark.sql import DataFrame, SparkSession

from bordereau.jobs import (
    exports,
    journal,
    ledger_archive,
    load,
    masking,
    pricing_experience,
    renewal_features,
    retention,
    star_schema,
    statements,
)
from bordereau.operators.fields import collapse_field_columns
from bordereau.plans.coverage import ALL_POLICIES_COLUMNS, ON_RISK_COLUMNS
from bordereau.sample_parameters import (
    AS_OF,
    EXPORT_END,
    EXPORT_START,
    HISTORY,
    MIDDLE_OF_2022,
    PRODUCT,
    SAMPLE_SECRET,
)
from bordereau.sources.extract import read_extract
from bordereau.sources.scratch import new_scratch_path


def export_on_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the on-risk CSV for personal auto and returns it with its field columns collapsed into one list."""
    mart = read_extract(spark, folder)
    output = new_scratch_path(spark, "on-risk")
    return collapse_field_columns(
        exports.export_on_risk(mart, PRODUCT, EXPORT_START, output), ON_RISK_COLUMNS
    )


def export_all_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the all-policies CSV for personal auto and returns it with its field columns collapsed into one list."""
    mart = read_extract(spark, folder)
    output = new_scratch_path(spark, "all-policies")
    exported_df = exports.export_all_policies(
        mart, PRODUCT, EXPORT_START, EXPORT_END, output
    )
    return collapse_field_columns(exported_df, ALL_POLICIES_COLUMNS)


def export_transaction_financial_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the financial impact CSV for personal auto and reads it back."""
    mart = read_extract(spark, folder)
    output = new_scratch_path(spark, "financial-impact")
    return exports.export_transaction_financial_impact(
        mart, PRODUCT, EXPORT_START, EXPORT_END, output
    )


def export_financial_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the ledger CSV and reads it back."""
    mart = read_extract(spark, folder)
    output = new_scratch_path(spark, "ledger")
    return exports.export_financial_transactions(mart, EXPORT_START, EXPORT_END, output)


def export_loss_run(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the loss run CSV for the reporting date and reads it back."""
    return exports.export_loss_run(
        read_extract(spark, folder), AS_OF, new_scratch_path(spark, "loss-run")
    )


def export_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all four CSV exports and returns the record count of each."""
    mart = read_extract(spark, folder)
    output = new_scratch_path(spark, "exports")
    return exports.export_report_batch(mart, PRODUCT, EXPORT_START, EXPORT_END, output)


def mart_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the extract into flat tables and returns the counts of loaded and quarantined rows."""
    return load.mart_load(read_extract(spark, folder), new_scratch_path(spark, "mart"))


def commission_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the commission statements for all months."""
    return statements.publish_commission_statements(
        read_extract(spark, folder), new_scratch_path(spark, "statements")
    )


def general_ledger_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the journal for all months and returns its trial balance."""
    return journal.general_ledger_journal(
        read_extract(spark, folder), new_scratch_path(spark, "journal")
    )


def pricing_experience_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the pricing experience for every quarter of the book's history."""
    mart = read_extract(spark, folder)
    output = new_scratch_path(spark, "experience")
    return pricing_experience.pricing_experience_table(
        mart, HISTORY.start, HISTORY.end, output
    )


def ledger_incremental_export(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the whole ledger in three incremental runs and returns the archive's monthly totals."""
    return ledger_archive.ledger_incremental_export(
        read_extract(spark, folder), new_scratch_path(spark, "archive"), runs=3
    )


def ledger_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the policy version dimension and the ledger fact table, and returns the totals per version."""
    return star_schema.ledger_star_schema(
        read_extract(spark, folder), new_scratch_path(spark, "star-schema")
    )


def renewal_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the account features of every renewal, using a one-year lookback window."""
    return renewal_features.renewal_feature_table(
        read_extract(spark, folder), new_scratch_path(spark, "renewals")
    )


def mart_retention_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the policies that had expired by mid-2022 and returns the live and archived row counts."""
    return retention.mart_retention_archive(
        spark, folder, MIDDLE_OF_2022, new_scratch_path(spark, "retention")
    )


def masked_mart_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the tables with personal data, masked with the sample secret, and returns the masked values."""
    return masking.masked_mart_copy(
        spark, folder, SAMPLE_SECRET, new_scratch_path(spark, "masked")
    )
