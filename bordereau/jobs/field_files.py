"""Write and read the coverage reports' JSON field lists as files for exchange with other systems."""

from pyspark.sql import DataFrame, SparkSession

from bordereau.operators.fields import pack_field_lists, unpack_field_lists
from bordereau.sources.files import escape_glob, replace_parquet
from bordereau.sources.mart import Mart

RECORD_SCHEMA = "entity string, characteristics_locator string, fields string"


def write_field_lists(mart: Mart, output: str) -> DataFrame:
    """Write and return one row per segment, with `fields` serialized in the JSON format used by the reports."""
    return replace_parquet(
        pack_field_lists(
            mart.custom_fields(), ["characteristics_locator", "entity"], "fields"
        ),
        output,
    )


def field_json_unpack(spark: SparkSession, source: str) -> DataFrame:
    """Explode the output of `write_field_lists` into one row per field. A malformed list fails the job."""
    df = spark.read.schema(RECORD_SCHEMA).parquet(escape_glob(source))
    return unpack_field_lists(df, "fields")
