"""Publishes commission statements as a table partitioned by month."""

from pyspark.sql import DataFrame

from bordereau.functions.dates import DEFAULT_ZONE
from bordereau.plans.commissions import commission_statements
from bordereau.sources.files import Location, escape_glob
from bordereau.sources.mart import Mart
from bordereau.sources.scratch import temporary_tables


def publish_commission_statements(
    mart: Mart, output: str, month: str | None = None, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Writes the statements to `output/month=<yyyy-MM>` and reads the whole table back.

    If `month` is given, only that partition is overwritten, even if it no longer has any statements. The other
    partitions stay as they were published, including their year-to-date totals.
    """
    with temporary_tables():
        statements = commission_statements(mart, month, tz)
        Location(mart.spark, output).claim_for_output(statements, "month=*")
        if month is None:
            writer = statements.hint("rebalance", "month").write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(output, mode="overwrite", partitionBy="month")
        else:
            statements.drop("month").write.parquet(
                f"{output}/month={month}", mode="overwrite"
            )
    return (
        mart.spark.read.schema(statements.schema)
        .parquet(escape_glob(output))
        .select(statements.columns)
    )
