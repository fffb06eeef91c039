"""Atomic commit protocol for file-based tables: an interrupted write applies fully or not at all.

1. Write the new data to a hidden *staging* directory next to the table.
2. Rename a *commit record* into place there. From this point, reads include the staged data.
3. Truncate the table with a Spark overwrite, then rename the record to mark that step as done.
4. Move the staged files into the table with a single rename, regardless of file count.
5. Move the record into the table directory, where it describes the last overwrite.

An append skips truncation and adds its files to the existing ones. Its record is kept as an
idempotency marker (``receipt``), so a later append with the same key is detected and skipped.
Truncating the table also deletes these markers.

The staging path is derived from the table path and every step is idempotent, so the next write
discards uncommitted data and completes any pending commit. Until then, readers use the commit
record to locate the data and never modify anything. Concurrent writers are not supported.
"""

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, struct, substring_index
from pyspark.sql.types import StructType

from tallyloom.sinks.publish import make_idempotency_token
from tallyloom.storage import Location

_DRAFT = "draft.json"
_COMMITTED = "committed.json"
_EMPTIED = "emptied.json"
_STAGED_ROWS = "rows"
_LAST_OVERWRITE = "_overwrite"
_RECEIPTS = "_appends"


@dataclass(frozen=True)
class Commit:
    """The commit record describing a single write.

    ``only`` limits an overwrite to one value of the first partition column. ``receipt`` is the
    idempotency token of an append, and is None for an overwrite.
    """

    format: str
    schema: dict
    partition_by: tuple[str, ...]
    only: int | None = None
    receipt: str | None = None

    def scope(self, table_dir: Location) -> Location:
        """Return the directory this commit targets: the whole table or a single partition."""
        return (
            table_dir
            if self.only is None
            else table_dir.child(f"{self.partition_by[0]}={self.only:d}")
        )

    def record_folder(self, table_dir: Location) -> Location:
        """Return the directory that stores the commit record once the write is complete."""
        relative_path = (
            f"{_RECEIPTS}/{self.receipt}" if self.receipt else _LAST_OVERWRITE
        )
        return self.scope(table_dir).child(relative_path)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            _create_overwrite_writer(df)
            .format(self.format)
            .partitionBy(*self.partition_by)
        )

    def no_rows(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([], StructType.fromJson(self.schema)).limit(0)


class DirectoryCommitter:
    """Commits atomic overwrites and appends to a table directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Location(spark, folder)
        self._staging = self._folder.hidden_sibling("staged")

    def overwrite(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: tuple[str, ...] = (),
        only: int | None = None,
    ) -> None:
        """Replace the table's data and schema. A failed write leaves both unchanged."""
        self.finish()
        self._write(df, Commit(file_format, df.schema.jsonValue(), partition_by, only))

    def append(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: tuple[str, ...] = (),
        key: str | None = None,
    ) -> bool:
        """Atomically append ``df``, which must match the table's schema.

        Skip the write and return False if the idempotency ``key`` was already used.
        """
        self.finish()
        token = uuid.uuid4().hex if key is None else make_idempotency_token(key)
        commit = Commit(file_format, df.schema.jsonValue(), partition_by, receipt=token)
        if commit.record_folder(self._table()).exists():
            return False
        self._write(df, commit)
        return True

    def has_layout(self, file_format: str, partition_by: tuple[str, ...]) -> bool:
        """Return whether the last recorded overwrite used this file format and partitioning."""
        commit = _read_commit_record(self._table().child(_LAST_OVERWRITE))
        return bool(commit) and (commit.format, tuple(commit.partition_by)) == (
            file_format,
            partition_by,
        )

    def finish(self) -> None:
        """Apply the pending commit, if any, by moving its staged files into the table."""
        if not (commit := _read_commit_record(self._staging)):
            return
        committed_marker = self._staging.child(_COMMITTED)
        emptied_marker = self._staging.child(_EMPTIED)
        if self._old_rows_must_go(commit):
            self._empty(commit)
        if committed_marker.exists():
            committed_marker.move_to(emptied_marker)
        table_dir = self._table()
        if (staged_dir := commit.scope(self._staging.child(_STAGED_ROWS))).exists():
            staged_dir.move_to(commit.scope(table_dir))
        self._announce(commit)
        self._staging.move_to(commit.record_folder(table_dir))

    def pending_rows(self) -> DataFrame | None:
        """Return the full table as it will be after the pending commit, or None without one."""
        if not (commit := _read_commit_record(self._staging)):
            return None
        staged_df = self._read(commit, self._staging.child(_STAGED_ROWS))
        if not self._old_rows_must_go(commit):
            # Object stores rename by copying, so an interruption can leave a file in both places.
            table_df = self._read(commit, self._table())
            retained_df = table_df.join(
                staged_df.select("file").distinct(), "file", "left_anti"
            )
        elif commit.only is not None:
            is_overwritten = col("row")[commit.partition_by[0]].eqNullSafe(commit.only)
            retained_df = self._read(commit, self._table()).filter(~is_overwritten)
        else:
            retained_df = staged_df.limit(0)
        return staged_df.unionByName(retained_df).select("row.*")

    def _write(self, df: DataFrame, commit: Commit) -> None:
        staging_existed = self._staging.exists()
        try:
            commit.writer(df).save(self._staging.child(_STAGED_ROWS).qualified_path)
        except Exception:
            if not staging_existed:
                self._staging.remove()
            raise
        self._staging.child(_DRAFT).write_text(json.dumps(asdict(commit)))
        self._staging.child(_DRAFT).move_to(self._staging.child(_COMMITTED))
        self.finish()

    def _old_rows_must_go(self, commit: Commit) -> bool:
        return not (commit.receipt or self._staging.child(_EMPTIED).exists())

    def _read(self, commit: Commit, folder: Location) -> DataFrame:
        """Read ``folder`` as a ``row`` struct and the relative path of its source ``file``."""
        schema = StructType.fromJson(commit.schema)
        columns = [
            *(c for c in schema.names if c not in commit.partition_by),
            *commit.partition_by,
        ]
        row_struct = struct(*(f"`{name}`" for name in columns)).alias("row")
        if not folder.exists():
            return commit.no_rows(self._spark).select(row_struct, lit("").alias("file"))
        df = (
            self._spark.read.format(commit.format)
            .schema(schema)
            .load(folder.qualified_path)
        )
        relative_path = substring_index(
            "_metadata.file_path", "/", -1 - len(commit.partition_by)
        )
        return df.select(row_struct, relative_path.alias("file"))

    def _table(self) -> Location:
        return self._folder

    def _empty(self, commit: Commit) -> None:
        """Truncate the commit's target directory.

        An empty partitioned overwrite with the _SUCCESS marker disabled leaves no files behind.
        """
        if not (target_dir := commit.scope(self._table())).is_empty():
            writer = _create_overwrite_writer(
                self._spark.sql("SELECT 0 AS value, 0 AS folder LIMIT 0")
            )
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            writer.partitionBy("folder").parquet(target_dir.qualified_path)

    def _announce(self, commit: Commit) -> None:
        """Hook for subclasses to update table metadata once the new files are in place."""


def read_parquet(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a consistent snapshot of a Parquet table, even if its last write was interrupted."""
    if (pending_df := DirectoryCommitter(spark, folder).pending_rows()) is not None:
        return pending_df.to(StructType.fromDDL(schema))
    return spark.read.schema(schema).parquet(folder)


def _read_commit_record(folder: Location) -> Commit | None:
    file_names = (_EMPTIED, _COMMITTED) if folder.exists() else ()
    record_file = next(filter(Location.exists, map(folder.child, file_names)), None)
    return record_file and Commit(**json.loads(record_file.read_text()))


def _create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")
