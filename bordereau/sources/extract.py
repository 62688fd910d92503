"""Readers for the mart's file extract: unioned and nested tables stored as `<name>.parquet` files or directories."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, explode_outer
from pyspark.sql.types import StructType

from bordereau.sources.files import Location, escape_glob
from bordereau.sources.mart import (
    CLAIM_LINE_FROM_CLAIM,
    CLAIM_LINE_FROM_SUB_CLAIM,
    Mart,
)
from bordereau.sources.schemas import EXTRACT_SCHEMAS, LEVELS, check_schema

# Mart table -> (extract table, `entity` value, foreign key in the extract, foreign key in the mart).
_UNIONED_TABLES = {
    "exposure": ("exposure_peril", "exposure", "owner_locator", "policy_locator"),
    "peril": ("exposure_peril", "peril", "owner_locator", "exposure_locator"),
    **{
        f"{level}_characteristics": (
            "policy_exposure_characteristics",
            level,
            "owner_locator",
            f"{level}_locator",
        )
        for level in ("policy", "exposure")
    },
    **{
        f"{level}_characteristics_fields": (
            "characteristics_fields",
            level,
            "characteristics_locator",
            f"{level}_characteristics_locator",
        )
        for level in LEVELS
    },
}

# Schema validation triggers a Spark job, so cache the result until the table changes.
_validated_schema_cache: dict[str, tuple[object, StructType]] = {}


class ExtractMart(Mart):
    """A mart that normalizes the extract lazily and reads the raw tables directly when that avoids a join or scan."""

    def __init__(
        self,
        spark: SparkSession,
        load_raw_table: Callable[[str], DataFrame],
        source: str,
    ):
        super().__init__(spark, self._unpack, source)
        self._packed = cache(load_raw_table)

    def custom_fields(self) -> DataFrame:
        return self._packed("characteristics_fields")

    def upper_segments(self) -> DataFrame:
        return self._packed("policy_exposure_characteristics").where(
            "entity IN ('policy', 'exposure')"
        )

    def claim_lines(self, keep_empty_claims: bool = False) -> DataFrame:
        explode_fn = explode_outer if keep_empty_claims else explode
        return (
            self._packed("claim")
            .withColumn("entry", explode_fn("sub_claims"))
            .selectExpr(
                *(f"{old} AS {new}" for old, new in CLAIM_LINE_FROM_CLAIM.items()),
                *(
                    f"entry.{old} AS {new}"
                    for old, new in CLAIM_LINE_FROM_SUB_CLAIM.items()
                ),
            )
        )

    def _unpack(self, table: str) -> DataFrame:
        if table in _UNIONED_TABLES:
            source_table, entity, source_key, target_key = _UNIONED_TABLES[table]
            entity_df = self._packed(source_table).where(f"entity = '{entity}'")
            return entity_df.drop("entity").withColumnRenamed(source_key, target_key)
        match table:
            case "policyholder":
                return self._packed("customer").selectExpr(
                    "CAST(c_custkey AS string) AS locator"
                )
            case "policy":
                return self._packed("insurance_policy").drop("grace_periods")
            case "grace_period":
                return _unnest(
                    self._packed("insurance_policy"), "grace_periods", "policy_locator"
                )
            case "claim":
                return self._packed("claim").drop("sub_claims")
            case "sub_claim":
                return _unnest(self._packed("claim"), "sub_claims", "claim_locator")
        return self._packed(table)


def read_extract(spark: SparkSession, folder: str) -> Mart:
    """Return a mart backed by the extract in `folder`.

    A table with a missing or mistyped column raises `SchemaError` on first access.
    Extra columns are passed through.
    """
    return ExtractMart(spark, partial(read_extract_table, spark, folder), folder)


def read_extract_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Validate an extract table's schema and read it in its raw (unioned or nested) form."""
    location = _locate_table(spark, folder, table)
    return spark.read.schema(_get_validated_schema(location, table)).parquet(
        escape_glob(location.path)
    )


def stream_extract_table(
    spark: SparkSession, folder: str, table: str, max_bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Read an extract table as a stream of existing and newly arriving files.

    A backlog is split into micro-batches of about `max_bytes_per_batch` to limit reprocessing after a failure.
    """
    location = _locate_table(spark, folder, table)
    is_file = location.is_file()
    if is_file or location.count("[^_.]*"):
        _get_validated_schema(location, table)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches it.
    path = (
        f"{escape_glob(folder)}/{{{table}.parquet}}"
        if is_file
        else escape_glob(location.path)
    )
    # By default Spark ignores files over a week older than the newest one, which could skip bulk-loaded files.
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_batch, maxFileAge="100000d"
    )
    return reader.schema(EXTRACT_SCHEMAS[table]).parquet(path)


def _locate_table(spark: SparkSession, folder: str, table: str) -> Location:
    location = Location(spark, f"{folder}/{table}.parquet")
    if not location.exists():
        raise FileNotFoundError(
            f"the extract has no table {table}: {location.path} does not exist"
        )
    return location


def _get_validated_schema(location: Location, table: str) -> StructType:
    version = location.version()
    cached_version, schema = _validated_schema_cache.get(location.path, (None, None))
    if version is None or version != cached_version:
        schema = location.spark.read.parquet(escape_glob(location.path)).schema
        check_schema(table, schema, EXTRACT_SCHEMAS[table])
        _validated_schema_cache[location.path] = version, schema
    return schema


def _unnest(df: DataFrame, array_column: str, parent_key: str) -> DataFrame:
    return df.selectExpr(
        f"locator AS {parent_key}", f"explode({array_column}) AS entry"
    ).select("entry.*", parent_key)
