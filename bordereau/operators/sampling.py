"""Deterministic stratified sampling with an exact sample size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import assert_true, col, count, least, lit, xxhash64

from bordereau.operators.latest import top_n_per_group
from bordereau.sources.scratch import materialize


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per stratum, or all rows if fewer, and add the stratum's count as `stratum_rows`.

    Selects the rows with the lowest hash of the seed and the unique `id_col`, so the sample does not
    depend on input order or partitioning. Null is treated as its own stratum.

    Only rows with a hash below a threshold are sorted. The threshold keeps `2 * sample_size + 200` rows
    per stratum on average, so the probability of too few is below 1e-40. In that case the job fails
    instead of returning an undersized sample.
    """
    if sample_size < 1:
        raise ValueError("the sample size must be at least 1")
    counts = df.groupBy(col(stratum_col).alias("_stratum")).agg(
        count("*").alias("stratum_rows")
    )
    # Materialized counts have a known size, so Spark can broadcast them without first shuffling the input.
    candidates = (
        df.join(
            materialize(counts, "strata"), col(stratum_col).eqNullSafe(col("_stratum"))
        )
        .withColumn("_lot", xxhash64(lit(seed).cast("bigint"), id_col))
        .where(
            (col("_lot") / 2.0**64 + 0.5) * col("stratum_rows") <= 2 * sample_size + 200
        )
    )
    has_expected_size = count("*").over(Window.partitionBy(stratum_col)) == least(
        "stratum_rows", lit(sample_size)
    )
    return (
        top_n_per_group(
            candidates, [stratum_col], ["_lot", id_col], sample_size, "_position"
        )
        .withColumn("_is_whole", has_expected_size)
        .where(
            assert_true(
                "_is_whole", "too few rows passed the threshold; use another seed"
            ).isNull()
        )
        .select(*df.columns, "stratum_rows")
    )
