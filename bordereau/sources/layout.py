"""Physical layout of the published mart tables, optimized for partition pruning and data skipping.

- The ledger is partitioned by posting month and sorted by time within each file.
- Current segments are separated from replaced ones, and both are clustered on a Hilbert curve over start and end.
  Each row group then spans a narrow range of both, so point-in-time and period queries can skip it by its statistics.
- Locators used in point lookups have Bloom filters, since min/max statistics do not help with opaque values.

The layout never affects query results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, when

from bordereau.functions.columns import Operand, as_column
from bordereau.functions.dates import DAY_MILLIS, format_date, to_epoch_millis
from bordereau.operators.curves import with_hilbert_index
from bordereau.sources.schemas import LEVELS

LEDGER_TABLE = "financial_transaction"
POSTED_MONTH = "posted_month_utc"

SEGMENT_TABLES = tuple(f"{level}_characteristics" for level in LEVELS)
BLOOM_FILTER_COLUMNS = {
    LEDGER_TABLE: ("policy_locator", "invoice_locator"),
    "invoice": ("locator",),
    "policy": ("locator",),
    "policy_modification": ("policy_locator",),
    "grace_period": ("policy_locator",),
}

# Month partition values sort chronologically only for four-digit years.
_EARLIEST, _LATEST = (
    to_epoch_millis(day, "UTC") for day in ("1900-01-01", "9999-12-01")
)


def month_partition(timestamp: Operand) -> Column:
    """Return the `POSTED_MONTH` value for a timestamp, in UTC so one layout serves reports in any time zone."""
    timestamp = as_column(timestamp)
    clamped = (
        when(timestamp < _EARLIEST, _EARLIEST)
        .when(timestamp > _LATEST, _LATEST)
        .otherwise(timestamp)
    )
    return format_date(clamped.cast("long"), "yyyy-MM", "UTC")


def apply_storage_layout(
    table: str, df: DataFrame, month: Column | None = None
) -> DataFrame:
    """Repartition and sort `df` according to the table's storage layout.

    The ledger gains the `POSTED_MONTH` partition column, which is the posting month unless overridden by `month`.
    """
    if table == LEDGER_TABLE:
        # Range partitioning spreads a high-volume month across tasks and gives each file a narrow time range.
        repartitioned_df = df.repartitionByRange("posted_timestamp", "id")
        with_month_df = repartitioned_df.withColumn(
            POSTED_MONTH,
            month_partition("posted_timestamp") if month is None else month,
        )
        return with_month_df.sortWithinPartitions(
            POSTED_MONTH, "posted_timestamp", "id"
        )
    if table in SEGMENT_TABLES:
        epoch_days = (
            expr(f"{bound}_timestamp div {DAY_MILLIS}") for bound in ("start", "end")
        )
        indexed_df = with_hilbert_index(df, "_place", *epoch_days)
        return indexed_df.orderBy(
            isnotnull("replaced_timestamp"), "_place", "locator"
        ).drop("_place")
    return df


def parquet_options(table: str) -> dict[str, str]:
    """Return the Parquet writer options for the table's Bloom filters, sized adaptively per row group."""
    options = {
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(4 << 20),
    }
    for column in BLOOM_FILTER_COLUMNS.get(table, ()):
        # Parquet omits the filter if all values fit the dictionary. Locators overflow it in large row groups anyway.
        options |= {
            f"parquet.bloom.filter.enabled#{column}": "true",
            f"parquet.enable.dictionary#{column}": "false",
        }
    return options
