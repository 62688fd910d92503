"""Fast profiling of the largest tables. Each report scans its table once and aggregates it into sketches or counts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
    substring_index,
)

from bordereau.functions.dates import DEFAULT_ZONE, month_label, month_number
from bordereau.functions.validity import is_issued_and_current
from bordereau.operators.joins import balanced_lookup, lookup
from bordereau.operators.ordered import OrderedGroups, running_sum
from bordereau.plans.books import BOOK_KEYS, policy_books
from bordereau.sources.mart import Mart
from bordereau.sources.scratch import materialize


def approx_active_policies(
    mart: Mart, tz: str = DEFAULT_ZONE, precision: int = 15
) -> DataFrame:
    """Estimate distinct policy and invoice counts in the ledger per month, per year and overall (`all`).

    The monthly HyperLogLog sketches are merged for the longer periods. The standard error is
    `1.04 / sqrt(2 ** precision)`, which is 0.6% by default.
    """
    metrics = {"policies": "policy_locator", "invoices": "invoice_locator"}
    sketches = (
        hll_sketch_agg(
            expr(f"if({column} IS NULL, NULL, xxhash64({column}))"), precision
        ).alias(name)
        for name, column in metrics.items()
    )
    return (
        mart["financial_transaction"]
        .where("posted_timestamp IS NOT NULL")
        .groupBy(month_number("posted_timestamp", tz).alias("month"))
        .agg(count("*").alias("transactions"), *sketches)
        .withColumn("month", month_label("month"))
        .withColumn("year", substring_index("month", "-", 1))
        .rollup("year", "month")
        .agg(
            F.sum("transactions").alias("transactions"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metrics),
        )
        .selectExpr("coalesce(month, year, 'all') AS period", "transactions", *metrics)
    )


def approx_premium_quantiles(mart: Mart) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of segment premium per product, currency and peril name.

    Uses the nearest-rank method. Spark's quantile sketch stores doubles, which cannot represent every premium
    exactly, so the percentiles are derived from segment counts per premium instead.
    """
    counts = (
        mart["peril_characteristics"]
        .where(is_issued_and_current() & col("premium").isNotNull())
        .transform(lookup, mart.keyed("peril", "name AS peril_name"), "peril_locator")
        .transform(
            balanced_lookup,
            policy_books(mart),
            "policy_locator",
            "locator",
            like=mart["peril_characteristics"],
        )
        .groupBy(struct(*BOOK_KEYS, "peril_name").alias("cover"), "premium")
        .count()
        .transform(materialize, "premium-counts")
    )
    ranked = (
        OrderedGroups.of(counts, ["cover"], ["premium"])
        .scan(rank=running_sum("count"))
        .to_frame()
    )
    quantiles = (
        f"min(premium) FILTER (WHERE 100 * rank >= {pct} * segments) AS p{pct}"
        for pct in (50, 90, 99)
    )
    return (
        lookup(
            ranked,
            counts.groupBy("cover").agg(F.sum("count").alias("segments")),
            "cover",
        )
        .groupBy("cover", "segments")
        .agg(*map(expr, quantiles))
        .select("cover.*", "segments", "p50", "p90", "p99")
    )


def approx_ledger_heavy_hitters(
    mart: Mart,
    columns: Sequence[str] = ("policy_locator", "commission_recipient"),
    share: float = 0.01,
) -> DataFrame:
    """Find the values that account for at least `share` of the non-null rows in each given ledger string column.

    All such values are reported, and none with a frequency below half of `share`. The frequent-items sketch
    has an error bound of `3.5 * total_rows / max_items_tracked`, so the cutoff is halfway between the two frequencies.
    """
    max_items_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    summaries_sql = ", ".join(
        f"""struct(
            '{column}' AS column_name,
            count({column}) AS total_rows,
            approx_top_k({column}, {top_k}, {max_items_tracked}) FILTER (WHERE {column} IS NOT NULL) AS leaders)"""
        for column in columns
    )
    return (
        mart["financial_transaction"]
        .selectExpr(f"array({summaries_sql}) AS summaries")
        .selectExpr("inline(summaries)")
        .selectExpr(
            "column_name", "inline(leaders) AS (value, estimated_rows)", "total_rows"
        )
        .where(col("estimated_rows") >= col("total_rows") * (0.75 * share))
    )
