"""Shared helpers for document tables: keys, labelled sampling and salted aggregation.

A document table has an integer `doc_id` and a `text`. Other columns are never read, regardless of their names.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

# `version` is a hash of the text, which distinguishes different texts that share an id.
KEY = ["doc_id", "version"]


def keyed(docs: DataFrame) -> DataFrame:
    """Select `KEY` and `text`, packing the original columns into the struct `row` to avoid name collisions."""
    text = col("text").cast("string")
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text).alias("version"),
        text.alias("text"),
        struct("*").withField("text", lit("")).alias("row"),
    )


def drop_key_columns(df: DataFrame) -> DataFrame:
    """Invert `keyed`, restoring the original columns with the current value of `text`."""
    return df.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def row_digest() -> Column:
    """Return a non-null 128-bit digest of `doc_id` and `text`, shared only by duplicate rows."""
    payload = concat_ws(
        " ", coalesce(col("doc_id").cast("string"), lit("")), col("text").cast("string")
    )
    return unhex(substring(sha2(payload, 256), 1, 32))


def line_hashes(text: Column | str) -> Column:
    """Hash each line of `text`, for use with `is_line_subset`."""
    return transform(split(text, "\n"), lambda line: xxhash64(line))


def is_line_subset(lines: Column | str, source_lines: Column | str) -> Column:
    """Check whether every non-empty line of a text occurs in the source. Both arguments are `line_hashes` arrays."""
    return size(array_except(lines, array_append(source_lines, xxhash64(lit(""))))) == 0


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_salt(df: DataFrame, spread_by: Column | str) -> DataFrame:
    """Add a `salt` column that spreads skewed groups over shuffle partitions and is deterministic across retries."""
    return df.withColumn(
        "salt", pmod(F.hash(spread_by), lit(4 * shuffle_partitions(df.sparkSession)))
    )


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], value_col: str, *, min_size: int = 1
) -> DataFrame:
    """Keep groups with at least `min_size` rows and add each group's smallest `value_col` as `minimum`.

    To handle skew, groups are salted by `value_col` and aggregated in two stages. For a given group, a task receives
    either at most one row per salt or the rows of one salt. `keys` must not be null.
    """
    salted = add_salt(df, value_col)
    window = Window.partitionBy(*keys)
    minima = (
        salted.groupBy(*keys, "salt")
        .agg(F.min(value_col).alias("minimum"), count("*").alias("size"))
        .withColumns(
            {
                "minimum": F.min("minimum").over(window),
                "size": F.sum("size").over(window),
            }
        )
        .where(col("size") >= min_size)
    )
    return salted.join(minima, [*keys, "salt"]).drop("salt", "size")


@dataclass(frozen=True)
class LabelledSample:
    """Sampled texts labelled 0 (bad) and 1 (good), with the total document count for each label."""

    bad: list[str]
    good: list[str]
    all_bad: int
    all_good: int


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    per_class: int = 1500,
    max_bytes: int = 32_768,
) -> LabelledSample:
    """Sample training texts by id hash, so the result does not depend on partitioning.

    The sample has at most `per_class` texts per label and excludes texts over `max_bytes`. Rows with a null id or
    text, and labels other than 0 and 1, are ignored. An id with both labels counts in both classes. If several texts
    share an id, the first in code point order is used.
    """
    labelled = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .where("label IN (0, 1)")
        .distinct()
    )
    labelled = labelled.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    class_counts = dict(labelled.groupBy("label").count().collect())
    hash_ordered = labelled.withColumn("lot", xxhash64("doc_id")).orderBy(
        "lot", "doc_id"
    )
    sampled_ids = [
        [
            row.doc_id
            for row in hash_ordered.where(col("label") == label).take(per_class)
        ]
        for label in (0, 1)
    ]
    # A literal id filter can be pushed down, letting the scan skip files and pages with no matching ids.
    sampled = docs.select("doc_id", "text").where(
        is_in_ids("doc_id", sampled_ids[0] + sampled_ids[1])
    )
    texts = dict(
        sampled.where(octet_length("text") <= max_bytes)
        .groupBy("doc_id")
        .agg(F.min("text"))
        .collect()
    )
    bad, good = (
        [texts[doc_id] for doc_id in ids if doc_id in texts] for ids in sampled_ids
    )
    return LabelledSample(bad, good, class_counts.get(0, 0), class_counts.get(1, 0))


def is_in_ids(column: str, ids: Sequence[int]) -> Column:
    """Build the equivalent of `isin` for a bounded list of integers, using a single JVM call."""
    return (
        expr(f"{column} IN ({', '.join(f'{int(value)}L' for value in ids)})")
        if ids
        else lit(False)
    )
