"""Tables stored as Parquet directories."""

import time
from collections.abc import Iterator
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StructType

from tallyloom.session import limit_split_size
from tallyloom.sinks.swap import DirectoryCommitter
from tallyloom.spec import INCOME
from tallyloom.storage import Location, is_committed

# Recovery relies on the _SUCCESS marker, which may be disabled in the cluster config.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Each write task sorts its rows by partition, which needs about eight times their on-disk size.
_BYTES_PER_WRITER = 32 << 20
# Keep row groups small, because a scan cannot split one across tasks.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(_BYTES_PER_WRITER // 2)}


def _read_directory(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a directory with columns in schema order. A missing path gives an empty DataFrame."""
    struct_type = StructType.fromDDL(schema)
    if not Location(spark, path).exists():
        return spark.createDataFrame([], struct_type).limit(0)
    return spark.read.schema(struct_type).parquet(path).to(struct_type)


def _check_layout(
    spark: SparkSession, path: str, partition_by: tuple[str, ...] = ()
) -> None:
    """Raise ValueError if the directory has entries that do not match the table's layout.

    An overwrite would delete them, and new partition directories would hide them from readers.
    """
    prefix = f"{partition_by[0]}=" if partition_by else "part-"
    if name := Location(spark, path).stray_child(prefix):
        raise ValueError(f"{path} holds {name!r}, which is not part of this table")


def _create_writer(
    df: DataFrame, partition_by: tuple[str, ...], mode: str = "static"
) -> DataFrameWriter:
    writer = df.write.format("parquet").partitionBy(*partition_by)
    return writer.option("partitionOverwriteMode", mode)


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table, partitioned by month by default so reads and repairs can prune."""

    path: str
    schema: str = INCOME.table_schema
    partition_by: tuple[str, ...] = ("year", "month_number")

    def __str__(self) -> str:
        return f"Parquet table {self.path}"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read a consistent snapshot, even if a write or rewrite was interrupted."""
        if (
            pending_df := DirectoryCommitter(spark, self.path).pending_rows()
        ) is not None:
            return self._conform(pending_df)
        df = _read_directory(spark, self.path, self.schema)
        for staging_path in self._stopped_rewrites(spark):
            rewritten_df = _read_directory(spark, staging_path, self.schema)
            df = df.filter(~self._in_partitions_of(rewritten_df)).union(rewritten_df)
        return df

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the table partitions that appear in ``df``, pruning all others."""
        return self.read(df.sparkSession).filter(self._in_partitions_of(df))

    def write(self, df: DataFrame, mode: str = "overwrite") -> None:
        """Atomically overwrite or append to the table, matching columns by name."""
        if mode == "overwrite":
            self._check_layout(df.sparkSession)
            self._overwrite(df)
        else:
            self.append(df)

    def append(self, df: DataFrame, key: str | None = None) -> bool:
        """Append atomically. Skip and return False if the idempotency ``key`` was already used."""
        self._check_layout(df.sparkSession)
        self.recover(df.sparkSession)
        committer = DirectoryCommitter(df.sparkSession, self.path)
        return committer.append(
            self._conform(df), partition_by=self.partition_by, key=key
        )

    def replace_year(self, df: DataFrame, year: int) -> None:
        """Overwrite a single year's partition, dropping any of its months missing from ``df``."""
        if self.partition_by[:1] != ("year",):
            raise ValueError(f"the {self} has no folder per year")
        self._check_layout(df.sparkSession)
        self.recover(df.sparkSession)
        self._overwrite(df.filter(f"year = {year:d}"), only=year)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files. AQE splits large partitions."""
        return self._conform(df).hint("rebalance", *self.partition_by)

    def replace_partitions(self, df: DataFrame, shuffle: bool = True) -> None:
        """Replace the partitions present in ``df`` using dynamic partition overwrite.

        If ``shuffle`` is False, each task writes one file per table partition in its input.
        """
        spark = df.sparkSession
        self._check_layout(spark)
        DirectoryCommitter(spark, self.path).finish()
        df = self.clustered(df) if shuffle else self._conform(df)
        with nullcontext() if shuffle else limit_split_size(spark, _BYTES_PER_WRITER):
            _create_writer(df, self.partition_by, "dynamic").mode("overwrite").parquet(
                self.path
            )

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from the table itself.

        Spark replaces partitions one at a time, so an interruption could lose one with no way to
        recompute it. The new rows are therefore staged under ``_rewrites`` first, so ``recover``
        can finish the overwrite. Call ``recover`` before reading the table to build ``df``.

        This does not shuffle, since rows read from the table are already grouped by partition.
        If a join or aggregation has redistributed them, pass them through ``clustered`` first.
        """
        spark = df.sparkSession
        self._check_layout(spark)
        staging_path = f"{self.path}/_rewrites/{time.time_ns()}"
        with Location(spark, staging_path).create_until_done():
            df.write.options(
                **_SUCCESS_MARKER_OPTIONS, **_SMALL_ROW_GROUP_OPTIONS
            ).mode("append").parquet(staging_path)
            self._apply(spark, staging_path)

    def recover(self, spark: SparkSession) -> None:
        """Complete any write or rewrite that was interrupted after its data was fully staged."""
        DirectoryCommitter(spark, self.path).finish()
        for staging_path in self._stopped_rewrites(spark):
            self._apply(spark, staging_path)

    def _stopped_rewrites(self, spark: SparkSession) -> Iterator[str]:
        for name in Location(spark, f"{self.path}/_rewrites").children():
            staging_path = f"{self.path}/_rewrites/{name}"
            if (
                is_committed(spark, staging_path)
                and not Location(spark, f"{staging_path}/_APPLIED").exists()
            ):
                yield staging_path

    def _in_partitions_of(self, df: DataFrame) -> Column:
        partition_key = concat_ws("/", *self.partition_by)
        return partition_key.isin(
            [value for (value,) in df.select(partition_key).distinct().collect()]
        )

    def _overwrite(self, df: DataFrame, only: int | None = None) -> None:
        committer = DirectoryCommitter(df.sparkSession, self.path)
        committer.overwrite(
            self._conform(df), partition_by=self.partition_by, only=only
        )

    def _apply(self, spark: SparkSession, staging_path: str) -> None:
        self.replace_partitions(
            spark.read.schema(self.schema).parquet(staging_path), False
        )
        Location(spark, f"{staging_path}/_APPLIED").touch()

    def _check_layout(self, spark: SparkSession) -> None:
        _check_layout(spark, self.path, self.partition_by)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))


@dataclass(frozen=True)
class BatchedTable:
    """A table written incrementally, with one partition directory per batch ID.

    Batch writes are idempotent: reusing an ID overwrites that batch, so a job that replays its
    last batch after a failure neither loses nor duplicates rows.
    """

    path: str
    schema: str
    number_column: str = "batch"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.options(**_SUCCESS_MARKER_OPTIONS).mode("overwrite").parquet(
            self._folder(batch_id)
        )

    def last_batch(self, spark: SparkSession) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        prefix = f"{self.number_column}="
        names = Location(spark, self.path).children()
        batch_ids = [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]
        committed_ids = (
            n
            for n in sorted(batch_ids, reverse=True)
            if is_committed(spark, self._folder(n))
        )
        return next(committed_ids, None)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all batches through the latest committed one, including the batch ID column."""
        return self.read_through(spark, self.last_batch(spark))

    def read_through(self, spark: SparkSession, max_batch_id: int | None) -> DataFrame:
        df = _read_directory(
            spark, self.path, f"{self.schema}, {self.number_column} int"
        )
        return df.filter(
            "false"
            if max_batch_id is None
            else f"{self.number_column} <= {max_batch_id}"
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{self.number_column}={batch_id}"


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned, full-refresh table and read it back."""
    _check_layout(df.sparkSession, path)
    DirectoryCommitter(df.sparkSession, path).overwrite(df)
    return df.sparkSession.read.schema(df.schema).parquet(path)
