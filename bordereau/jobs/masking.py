"""Publishes masked copies of the tables with personal data for analysts: identifiers tokenized, free text removed."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, nullif, when

from bordereau.functions.text import category
from bordereau.functions.tokens import TOKEN_PATTERN, hmac_sha256
from bordereau.jobs.concurrency import run_concurrently
from bordereau.sources.extract import read_extract_table
from bordereau.sources.publishing import (
    OutputCheckError,
    publishing,
    read_published,
    write_table,
)

logger = logging.getLogger(__name__)

# Custom fields that identify a person, and those that are safe to expose. All others are nulled, as they may hold PII.
IDENTITY_FIELDS = ("driver_firstname", "driver_lastname", "driver_license", "vin")
UNMASKED_FIELDS = tuple("""
    channel territory credit_tier discount drivers driver_designation insured_value year make construction lienholders
    lender deductible limit
    """.split())

# Maps each table to its row key expression and the column to mask.
_TABLES = {
    "insurance_policy": ("locator", "policyholder_locator"),
    "characteristics_fields": ("concat(entity, ':', id)", "field_value"),
    "claim_payable": ("locator", "recipient"),
}


def masked_mart_copy(
    spark: SparkSession, extract: str, secret: str, output: str
) -> DataFrame:
    """Masks the policies, custom fields and claim payments of an extract and publishes them as `output/<table>.parquet`.

    Policyholders, payees and the values of `IDENTITY_FIELDS` become HMAC-SHA-256 tokens keyed with `secret`, so they
    still join across tables and deliveries. Field values are trimmed and lower-cased first. Empty identifiers,
    comments, and all other field values except those of `UNMASKED_FIELDS` become null. Extra columns are copied
    unchanged. Masking needs no shuffle, and neither the secret nor a list of identifiers is written.

    The previous copy is replaced only after validating that the new one has all rows and is fully masked. Returns the
    `table_name`, `row_key` and `masked_value` of every published row.
    """
    tables = {table: read_extract_table(spark, extract, table) for table in _TABLES}
    tokenize = hmac_sha256(spark, secret)
    with publishing(output, "*.parquet", *tables.values()) as staging_dir:

        def write_masked_table(table: str) -> None:
            masked_df = tables[table].withColumns(_masks(table, tokenize))
            _validate_masked_table(
                table,
                tables[table],
                write_table(masked_df, staging_dir / f"{table}.parquet"),
            )

        run_concurrently(spark, write_masked_table, tables)
    masked_value_dfs = (
        read_published(spark, output, f"{table}.parquet").selectExpr(
            f"'{table}' AS table_name", f"{key} AS row_key", f"{column} AS masked_value"
        )
        for table, (key, column) in _TABLES.items()
    )
    return reduce(DataFrame.union, masked_value_dfs)


def _masks(table: str, tokenize: Callable[[Column], Column]) -> dict[str, Column]:
    _, column = _TABLES[table]
    if table == "characteristics_fields":
        field_name = col("field_name")
        unmasked_value = when(field_name.isin(*UNMASKED_FIELDS), col(column))
        return {
            column: unmasked_value.when(
                field_name.isin(*IDENTITY_FIELDS), tokenize(category(column))
            )
        }
    nulled_columns = (
        {"comment": lit(None).cast("string")} if table == "claim_payable" else {}
    )
    return {column: tokenize(nullif(column, lit("")))} | nulled_columns


def _validate_masked_table(table: str, rows: DataFrame, written_df: DataFrame) -> None:
    value = col(_TABLES[table][1])
    is_allowed = value.rlike(TOKEN_PATTERN)
    if table == "characteristics_fields":
        is_allowed = (
            col("field_name").isin(*UNMASKED_FIELDS)
            | col("field_name").isin(*IDENTITY_FIELDS) & is_allowed
        )
    is_masked = (value.isNull() | is_allowed) & (
        isnull("comment") if table == "claim_payable" else True
    )
    rows_read, (rows_written, rows_masked) = (
        rows.count(),
        written_df.agg(count("*"), count_if(is_masked)).first(),
    )
    if not rows_read == rows_written == rows_masked:
        raise OutputCheckError(
            f"of the {rows_read} rows of {table}, {rows_written} were written and {rows_masked} are masked"
        )
    logger.info("%s: %d rows masked", table, rows_written)
