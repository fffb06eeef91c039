"""Report file sources: a directory tree, or a Parquet archive of one.

Both sources return a *files* DataFrame with ``source_path`` (relative to the base directory),
``modified_at`` and ``size_bytes``. Each row has either the file's bytes in ``content`` or, if they
have not been fetched yet, the URI of the base directory in ``base``.
"""

import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit

from tallyloom.schemas import TABLE_SCHEMAS
from tallyloom.session import spread
from tallyloom.sinks.parquet import save_table
from tallyloom.sinks.swap import read_parquet
from tallyloom.sources.folders import (
    LIST_PAGE_SIZE,
    folder_entries,
    is_permanent_error,
    fetch_file_metadata,
)
from tallyloom.storage import Location
from tallyloom.workspace import materialize

_ENTRY_SCHEMA = pa.schema(
    {
        "source_path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "error": pa.string(),
    }
)
_ENTRY_SCHEMA_DDL = (
    "source_path string, is_folder boolean, modified_at timestamp_ntz, size_bytes bigint, "
    "error string"
)
_MAX_CONCURRENT_READS = 16

FileSystemFactory = Callable[[str], tuple[fs.FileSystem, str]]


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow filesystem and a path within it."""
    filesystem, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return filesystem, path.rstrip("/")


@dataclass(frozen=True)
class FileListing:
    """The listed ``files``, and the ``source_path`` and ``error`` of each ``unlistable`` folder."""

    files: DataFrame
    unlistable: DataFrame


@dataclass(frozen=True)
class FolderTree:
    """A source of files at any depth under ``<base>/<year>``, on storage shared by all executors.

    The listing runs on the executors and stays distributed. Spark's ``binaryFile`` source would
    hold it on the driver, skip the empty and underscore-prefixed files that an audit must report,
    and read a file's content before a join could filter it out as already loaded.

    Attributes:
        base: The directory that contains the year directories.
        spread_levels: Number of subdirectory levels under each year that are repartitioned across
            tasks for listing. Increase it for deep trees. Reads are always distributed per file.
        connect: Filesystem factory called on the executors. Override it to supply credentials or
            to paginate object store listings; see ``folders.PaginatedStorage``.
    """

    base: str
    spread_levels: int = 1
    connect: FileSystemFactory = open_filesystem

    def exists(self, spark: SparkSession) -> bool:
        return Location(spark, self.base).is_folder()

    def present_years(self, spark: SparkSession, years: Sequence[int]) -> list[int]:
        """Return the years whose directory exists, even if it is empty."""
        return [
            year for year in years if Location(spark, f"{self.base}/{year}").is_folder()
        ]

    def listing(self, spark: SparkSession, years: Sequence[int]) -> FileListing:
        """List the given year directories and materialize the result, without opening any file."""
        uri = Location(spark, self.base).uri
        year_folders = sorted({str(year) for year in years})
        entries_df = spark.range(
            len(year_folders), numPartitions=len(year_folders)
        ).select(
            get(lit(year_folders), expr("int(id)")).alias("source_path"),
            expr("true AS is_folder"),
        )
        expand_folders = partial(_expand_folders, self.connect, uri)
        for _ in range(self.spread_levels):
            entries_df = entries_df.mapInArrow(
                partial(expand_folders, False), _ENTRY_SCHEMA_DDL
            )
            entries_df = spread(entries_df, "source_path")
        entries_df = materialize(
            entries_df.mapInArrow(partial(expand_folders, True), _ENTRY_SCHEMA_DDL),
            "tree",
        )
        files_df = spread(
            entries_df.filter("error IS NULL").drop("is_folder", "error"), "source_path"
        )
        return FileListing(
            files_df.withColumns({"content": expr("binary(NULL)"), "base": lit(uri)}),
            entries_df.filter("error IS NOT NULL").select("source_path", "error"),
        )


@dataclass(frozen=True)
class Archive:
    """A directory tree stored as a Parquet table, one row per file. Efficient for many files."""

    base: str
    connect = staticmethod(open_filesystem)

    def exists(self, spark: SparkSession) -> bool:
        return Location(spark, self.base).exists()

    def present_years(self, spark: SparkSession, years: Sequence[int]) -> list[int]:
        """Return the years that have at least one file of any type."""
        presence_df = self._read(spark, years).selectExpr(
            *(f"any({_year_folder_predicate(year)})" for year in years)
        )
        return [
            year for year, is_present in zip(years, presence_df.first()) if is_present
        ]

    def listing(self, spark: SparkSession, years: Sequence[int]) -> FileListing:
        """List the files for the given years. ``unlistable`` is always empty for an archive."""
        archive_df = self._read(spark, years)
        unlistable_df = archive_df.selectExpr(
            "source_path", "string(NULL) AS error"
        ).limit(0)
        return FileListing(archive_to_files(archive_df), unlistable_df)

    def _read(self, spark: SparkSession, years: Sequence[int]) -> DataFrame:
        archive_df = read_parquet(spark, self.base, TABLE_SCHEMAS["report_files"])
        return archive_df.filter(year_folders_predicate(years))


ReportSource = FolderTree | Archive


def year_folders_predicate(years: Iterable[int]) -> str:
    """Build a ``source_path`` predicate that Parquet scans can push down to skip row groups."""
    return " OR ".join(_year_folder_predicate(year) for year in years)


def _year_folder_predicate(year: int) -> str:
    return f"startswith(source_path, '{year:d}/')"


def archive_to_files(archive_df: DataFrame) -> DataFrame:
    """Convert an archive scan to a files DataFrame.

    Decoding costs far more per byte than scanning, so an archive with fewer partitions than there
    are cores is repartitioned first. Larger archives are never shuffled.
    """
    num_cores = archive_df.sparkSession.sparkContext.defaultParallelism
    if archive_df.rdd.getNumPartitions() < num_cores:
        archive_df = archive_df.repartition(num_cores, "source_path")
    return archive_df.selectExpr(
        "source_path",
        "modified_at",
        "bigint(length(content)) AS size_bytes",
        "content",
        "string(NULL) AS base",
    )


def exclude_processed_files(files_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the files whose ``source_path`` is not in ``processed_df``.

    The anti join runs on paths only. The few new paths can usually be broadcast to the scan, which
    avoids shuffling the contents of the processed files.
    """
    new_paths_df = files_df.select("source_path").join(
        processed_df, "source_path", "left_anti"
    )
    new_files_df = files_df.join(
        materialize(new_paths_df, "new-paths"), "source_path", "left_semi"
    )
    return spread(new_files_df, "source_path")


def pack_files(
    files_df: DataFrame, path: str, connect: FileSystemFactory = open_filesystem
) -> Archive:
    """Overwrite an archive with the given files. Unreadable files are stored with empty content."""
    archive_df = files_df.select(
        "source_path", "modified_at", "content", "base"
    ).mapInArrow(partial(_attach_contents, connect), TABLE_SCHEMAS["report_files"])
    save_table(archive_df, path)
    return Archive(path)


def unpack_archive(archive_df: DataFrame, base: str) -> FolderTree:
    """Extract an archive to a directory tree. Task retries are idempotent."""
    uri = Location(archive_df.sparkSession, base).uri
    filesystem, root = open_filesystem(uri)
    filesystem.create_dir(root)
    written_df = (
        archive_to_files(archive_df)
        .select("source_path", "content")
        .mapInArrow(partial(_write_files, uri), "source_path string")
    )
    written_df.write.format("noop").mode("append").save()
    return FolderTree(base)


def fetch_contents(
    batches: Iterator[pa.RecordBatch], connect: FileSystemFactory = open_filesystem
) -> Iterator[tuple[dict, bytes | OSError | None]]:
    """Yield each file with its content, or with the error if it is missing or access is denied.

    Other storage errors may be transient, so they fail the task and let Spark retry it. Remote
    reads run concurrently because their latency exceeds the time to decode a small file.
    """
    cached_connect = cache(connect)

    def fetch(file: dict) -> tuple[dict, bytes | OSError | None]:
        base = file.pop("base")
        content = file.pop("content")
        if base is None:
            return file, content
        filesystem, root = cached_connect(base)
        try:
            with filesystem.open_input_file(f"{root}/{file['source_path']}") as stream:
                return file, stream.read()
        except OSError as error:
            if not is_permanent_error(error):
                raise
            return file, error

    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        for batch in batches:
            base_uris = batch["base"].drop_null().unique().to_pylist()
            map_fn = (
                map if all(base.startswith("file:") for base in base_uris) else pool.map
            )
            for start in range(0, batch.num_rows, _MAX_CONCURRENT_READS):
                yield from map_fn(
                    fetch, batch.slice(start, _MAX_CONCURRENT_READS).to_pylist()
                )


def _expand_folders(
    connect: FileSystemFactory,
    uri: str,
    to_the_bottom: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each directory row with its entries, recursively if ``to_the_bottom`` is set.

    File rows are passed through.
    """
    filesystem, root = connect(uri)
    list_entries = partial(
        folder_entries, filesystem, root, to_the_bottom=to_the_bottom
    )
    entries = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in (list_entries(row["source_path"]) if row["is_folder"] else [row])
    )
    if to_the_bottom:
        entries = fetch_file_metadata(filesystem, root, entries)
    for page in batched(entries, LIST_PAGE_SIZE):
        yield pa.RecordBatch.from_pylist(list(page), _ENTRY_SCHEMA)


def _attach_contents(
    connect: FileSystemFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in fetch_contents([batch], connect):
            record = file | {
                "content": b"" if isinstance(content, OSError) else content
            }
            yield pa.RecordBatch.from_pylist(
                [record], batch.drop_columns("base").schema
            )


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_filesystem(uri)
    for batch in batches:
        for source_path, content in zip(
            batch["source_path"].to_pylist(), batch["content"]
        ):
            if {"", ".", ".."} & set(source_path.split("/")):
                raise ValueError(
                    f"not a plain path below the base folder: {source_path!r}"
                )
            path = f"{root}/{source_path}"
            filesystem.create_dir(posixpath.dirname(path))
            with filesystem.open_output_stream(path, compression=None) as stream:
                stream.write(content.as_buffer())
        yield batch.select(["source_path"])
