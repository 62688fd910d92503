"""Spark session configuration tuned for these jobs. The settings are optional and do not affect results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Use a shuffled hash join when every build-side partition is below this size, to avoid sorting the larger side.
SHUFFLED_HASH_JOIN_SETTINGS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}
# Let a task write to two partition directories concurrently without sorting its rows by partition. Spark falls back to
# sorting as soon as the number of open writers reaches this limit, so it must be 3 rather than 2.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

RECOMMENDED_SETTINGS = {
    # Rely on adaptive query execution (AQE) to handle skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, Spark records only the average block size above 2,000 shuffle partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    **SHUFFLED_HASH_JOIN_SETTINGS,
    # A Bloom filter on one period's invoices drops other periods' ledger lines before the shuffle. By default Spark
    # builds one only when the creation side is at most 10 MB. These settings fit 15 million keys in 16 MB.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "10g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "15000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "15000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**27),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(2**27),
    # Recording the Python call site of every column expression costs more than planning a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single report generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own classes, and a per-session class loader slows compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "bordereau", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `RECOMMENDED_SETTINGS`, overridden by `settings`. `spark-submit` sets the master."""
    return (
        SparkSession.builder.appName(name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply any `settings` not already set until the block exits. This affects all threads using the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
