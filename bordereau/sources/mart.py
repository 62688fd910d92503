"""Storage-agnostic access to the 19 tables of the insurance data mart, as used by the reports."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache, cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bordereau.functions.validity import in_period
from bordereau.operators.joins import lookup, salted_lookup, with_children
from bordereau.sources.files import IncompleteOutputError, escape_glob
from bordereau.sources.layout import LEDGER_TABLE, POSTED_MONTH, month_partition
from bordereau.sources.run_log import RunLog
from bordereau.sources.schemas import LEVELS, TABLE_SCHEMAS, conform_to_schema

# Table property set when the ledger is bucketed by invoice: a JSON list of invoices too large for a single task.
HOT_INVOICES = "bordereau.hotInvoices"

# Column aliases used when a claim and its sub-claim are flattened into one row.
CLAIM_LINE_FROM_CLAIM = {
    "locator": "claim_locator",
    "policy_locator": "policy_locator",
    "product_name": "claim_product_name",
    "created_timestamp": "claim_created_timestamp",
    "discarded": "discarded",
}
CLAIM_LINE_FROM_SUB_CLAIM = {
    "locator": "sub_claim_locator",
    "policy_locator": "sub_claim_policy_locator",
    "peril_locator": "peril_locator",
    "loss_reserve_id": "loss_reserve_id",
    "expense_reserve_id": "expense_reserve_id",
    "created_timestamp": "sub_claim_created_timestamp",
}


class Mart:
    """A set of tables loaded lazily through `load_table(name)` and accessed by name, e.g. `mart["invoice"]`.

    `source` identifies the mart, so that a job only resumes work that it started on the same one.
    """

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame], source: str
    ):
        self.spark = spark
        self.source = source
        self._open_table = cache(load_table)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in TABLE_SCHEMAS:
            raise KeyError(f"the mart has no table {table!r}")
        return self._open_table(table)

    def keyed(
        self, table: str, *columns: str, where: Column | str | None = None
    ) -> DataFrame:
        """Select `columns` from a table, along with its `locator` aliased to the join key `<table>_locator`.

        `columns` are SQL expressions. The `where` filter is applied before the projection.
        """
        df = self[table] if where is None else self[table].where(where)
        return df.selectExpr(f"locator AS {table}_locator", *columns)

    def posted_lines(self, start: int, end: int) -> DataFrame:
        """Return the ledger lines posted in the given period."""
        return self[LEDGER_TABLE].where(in_period("posted_timestamp", start, end))

    def invoiced_lines(self, *lookup_dfs: DataFrame) -> DataFrame:
        """Join the ledger to each of the given invoice or payment DataFrames on `invoice_locator`."""
        return reduce(
            lambda acc, df: lookup(acc, df, "invoice_locator"),
            lookup_dfs,
            self[LEDGER_TABLE],
        )

    def custom_fields(self) -> DataFrame:
        """Union the custom fields of all three levels, keyed by `entity` and `characteristics_locator`."""
        return self._stack(
            LEVELS,
            "{}_characteristics_fields",
            "{}_characteristics_locator",
            "characteristics_locator",
        )

    def upper_segments(self) -> DataFrame:
        """Union the policy and exposure segments, with `entity` and `owner_locator` identifying the parent."""
        return self._stack(
            ("policy", "exposure"), "{}_characteristics", "{}_locator", "owner_locator"
        )

    def claim_lines(self, keep_empty_claims: bool = False) -> DataFrame:
        """Return one row per sub-claim, joined to its claim.

        With `keep_empty_claims`, a claim without sub-claims also produces one row.
        """
        claims_df = self["claim"].selectExpr(
            *(f"{old} AS {new}" for old, new in CLAIM_LINE_FROM_CLAIM.items())
        )
        sub_claims_df = self["sub_claim"].selectExpr(
            "claim_locator",
            *(f"{old} AS {new}" for old, new in CLAIM_LINE_FROM_SUB_CLAIM.items()),
        )
        join_fn = with_children if keep_empty_claims else lookup
        return join_fn(claims_df, sub_claims_df, ["claim_locator"])

    def _stack(
        self,
        levels: tuple[str, ...],
        table_template: str,
        key_template: str,
        output_key: str,
    ) -> DataFrame:
        level_dfs = [
            self[table_template.format(level)]
            .select(TABLE_SCHEMAS[table_template.format(level)].names)
            .withColumnRenamed(key_template.format(level), output_key)
            .withColumn("entity", lit(level))
            for level in levels
        ]
        return reduce(DataFrame.unionByName, level_dfs)


class _FolderMart(Mart):
    """A Parquet-backed mart that uses partition pruning when the ledger is partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, lambda table: self._stored(table).drop(POSTED_MONTH), path
        )
        self._stored = cache(self._read)

    def posted_lines(self, start: int, end: int) -> DataFrame:
        ledger_df = self._stored(LEDGER_TABLE).where(
            in_period("posted_timestamp", start, end)
        )
        if POSTED_MONTH in ledger_df.columns:
            ledger_df = ledger_df.where(
                col(POSTED_MONTH).between(
                    month_partition(start), month_partition(end - 1)
                )
            )
        return ledger_df.drop(POSTED_MONTH)

    def _read(self, table: str) -> DataFrame:
        return conform_to_schema(
            table,
            self.spark.read.parquet(escape_glob(f"{self.source}/{table}")),
            TABLE_SCHEMAS[table],
        )


class _CatalogMart(Mart):
    """A catalog-backed mart that uses bucketed joins if `publish_catalog` bucketed the ledger, invoices and payments."""

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__(spark, self._read, namespace)

    def invoiced_lines(self, *lookup_dfs: DataFrame) -> DataFrame:
        if (hot_keys := self._hot_invoices) is None:
            return super().invoiced_lines(*lookup_dfs)
        # Each bucket is processed by a single task, so join hot invoices separately with salting to avoid skew.
        join_key = "invoice_locator"
        bucketed_df = self[LEDGER_TABLE].where(~col(join_key).isin(hot_keys))
        skewed_df = self[LEDGER_TABLE].where(col(join_key).isin(hot_keys))
        for df in lookup_dfs:
            bucketed_df = bucketed_df.join(df, join_key)
            skewed_df = salted_lookup(skewed_df, df, [join_key], hot_keys, "id")
        return bucketed_df.unionByName(skewed_df) if hot_keys else bucketed_df

    @cached_property
    def _hot_invoices(self) -> list[str] | None:
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.source}.{LEDGER_TABLE}").collect()
        )
        return json.loads(properties.get(HOT_INVOICES, "null"))

    def _read(self, table: str) -> DataFrame:
        return conform_to_schema(
            table, self.spark.table(f"{self.source}.{table}"), TABLE_SCHEMAS[table]
        )


def read_tables(spark: SparkSession, path: str) -> Mart:
    """Return a mart backed by one Parquet directory per table, as published by `jobs.load.mart_load`."""
    if RunLog(spark, path).interrupted() is not None:
        raise IncompleteOutputError(f"the last load of {path} has not finished")
    return _FolderMart(spark, path)


def read_catalog(spark: SparkSession, namespace: str) -> Mart:
    """Return a mart backed by the tables or views in a Spark catalog namespace."""
    return _CatalogMart(spark, namespace)
