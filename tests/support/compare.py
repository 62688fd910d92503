"""Helpers to build and inspect small DataFrames and compare results with DuckDB on the same extract."""

import io
import math
import os
from collections import Counter
from contextlib import contextmanager, redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bordereau.sources.schemas import EXTRACT_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "varchar[]": "array<string>"}


def connect_duckdb(extract_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the extract."""
    connection = duckdb.connect()
    for table in EXTRACT_SCHEMAS:
        path = os.path.join(extract_dir, f"{table}.parquet")
        if os.path.exists(path):
            connection.read_parquet(
                os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            ).create_view(table)
    return connection


def create_df(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def explain_plan(df: DataFrame) -> str:
    """Return the output of `df.explain()` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def sum_scan_metric(df: DataFrame, table: str, metric: str = "numOutputRows") -> int:
    """Execute `df` and sum a metric over its scans of `table`. The query must be planned with AQE disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    table_scans = (
        scan
        for scan in scans
        if scan.relation().location().rootPaths().head().getName().split(".")[0]
        == table
    )
    return sum(scan.metrics().apply(metric).value() for scan in table_scans)


def max_task_row_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(df.selectExpr("spark_partition_id()").collect())
    return max(partition_sizes.values()) / partition_sizes.total()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_matches_sql(df: DataFrame, sql: str, extract_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB query. Only doubles are compared with a tolerance."""
    with connect_duckdb(extract_dir) as connection:
        relation = connection.sql(sql)
        types = [str(column_type).lower() for column_type in relation.types]
        expected_dtypes = list(
            zip(relation.columns, (_SPARK_TYPES.get(name, name) for name in types))
        )
        expected = _sort_rows(relation.fetchall())
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    actual = collect_sorted_rows(df)
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (False, 0) if value is None else (True, value) for value in row
        ],
    )


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-7)
    return ours == theirs
