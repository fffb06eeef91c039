"""SparkSession setup, recommended configuration and parallelism helpers."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sets and sketches are aggregated per file, state or month. The default threshold of 128
    # groups would force a fallback to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The recommended settings affect performance, not results."""
    builder = SparkSession.builder.appName("tallyloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def limit_split_size(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap the input split size at ``max_bytes``, keeping any lower session limit."""
    number, unit = re.match(
        r"\s*(\d+)([a-z]?)", spark.conf.get(_MAX_PARTITION_BYTES_KEY).lower()
    ).groups()
    configured_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return setting(
        spark, _MAX_PARTITION_BYTES_KEY, str(min(max_bytes, configured_bytes))
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for work whose cost Spark cannot estimate from input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, column: str) -> DataFrame:
    """Repartition by a hash of ``column`` ahead of an expensive transformation.

    Spark would otherwise pack a small input into too few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), xxhash64(column))
