"""Readers for a data directory's tables, each stored as ``<name>.parquet`` with a fixed schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyloom.schemas import TABLE_SCHEMAS
from tallyloom.sinks.swap import read_parquet
from tallyloom.storage import Location

# Hidden metadata column that holds each row's index within its Parquet file.
ROW_INDEX_COLUMN = "_metadata.row_index"

_BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register a temporary view for each table that exists in the data directory."""
    for name in TABLE_SCHEMAS:
        if Location(spark, table_path(data_dir, name)).exists():
            read_table(spark, data_dir, name).createOrReplaceTempView(name)


def rate_limited_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes a backlog in micro-batches sized to the cluster."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of the Parquet files that are added to it."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    glob_pattern = table_path(data_dir, f"{{{name}}}")
    return (
        rate_limited_stream_reader(spark)
        .schema(TABLE_SCHEMAS[name])
        .parquet(glob_pattern)
    )
