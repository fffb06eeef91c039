"""Read and write web archives (WARC 1.1, ISO 28500) as DataFrames with one row per record.

Each record has a text ``head`` (the version line and header lines) and a binary ``block``.
Executors stream files through PyArrow, so they must be on a filesystem that PyArrow supports.
"""

import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    transform,
    translate,
)

from tallyloom.llm.warc_files import Record, read_records
from tallyloom.session import get_parallelism
from tallyloom.sources.files import FileSystemFactory, open_filesystem
from tallyloom.sources.folders import is_permanent_error
from tallyloom.storage import Location
from tallyloom.workspace import materialize

_RECORD_SCHEMA = pa.schema(
    {"uri": "string", "head": "string", "block": "binary", "error": "string"}
)
_FILE_SCHEMA = pa.schema(
    {"uri": "string", "series": "string", "n_records": "int64", "n_bytes": "int64"}
)
_BATCH_BYTES = 4 << 20


def header(name: str, any_case: bool = True) -> Column:
    """Extract a header's first value from the ``head`` column, or null if it is missing or empty.

    If the exact casing of the name is known, ``any_case=False`` is much faster.
    """
    pattern = "(?i)" * any_case + rf"\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract("head", pattern, 1), lit(""))


def digest(content: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest of ``content`` in WARC format."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            conv(hex_digest.substr(start, 10), 16, 32) for start in (1, 11, 21, 31)
        )
        digits = concat(*(lpad(chunk, 8, "0") for chunk in chunks))
        return translate(
            digits,
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return concat(lit("sha1:"), transform(array(sha1(content)), hex_to_base32)[0])


def record_id(*key_cols: Column) -> Column:
    """Build a deterministic name-based UUID, so record ids are stable across task retries."""
    hex_digest = md5(concat_ws("\n", *key_cols))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def build_record_head(headers: Mapping[str, Column], block: Column) -> Column:
    """Build a record head, including the block's digest and length. Null headers are omitted."""

    def replace_newlines(value: Column) -> Column:
        return replace(replace(value, lit("\r"), lit(" ")), lit("\n"), lit(" "))

    lines = (
        concat(lit(f"{name}: "), replace_newlines(value))
        for name, value in headers.items()
    )
    block_digest = concat(lit("WARC-Block-Digest: "), digest(block))
    length = concat(lit("Content-Length: "), octet_length(block))
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, block_digest, length)


def read_archives(
    files: DataFrame, connect: FileSystemFactory = open_filesystem
) -> DataFrame:
    """Read the files listed in the ``uri`` column as ``uri``, ``head`` and ``block`` records.

    Files ending in ``.gz`` are decompressed. Each corrupt section produces one row with an
    ``error`` and no record data, and reading resumes at the next gzip member or version line. A
    missing file or denied access also produces an error row; any other storage error fails the task
    so that Spark retries it. Null URIs are skipped, and duplicate URIs are read again.
    """
    uris = files.select("uri").filter("uri IS NOT NULL")
    return uris.repartition(get_parallelism(files.sparkSession)).mapInArrow(
        partial(_read_files, connect),
        "uri string, head string, block binary, error string",
    )


def write_archives(
    records: DataFrame, folder: str, compression_level: int = 1
) -> DataFrame:
    """Write records and return each file's ``uri``, ``series``, ``n_records`` and ``n_bytes``.

    Each task writes one file per ``series`` value, which is used as the file name suffix. Each
    record is a separate gzip member so that readers can seek to it. Files are written to a
    temporary path and renamed when complete, and task retries overwrite them, so no record is lost
    or duplicated. Rows with a null head are skipped, and a null block is written as empty.
    """
    prefix = f"{Location(records.sparkSession, folder).uri}/{uuid.uuid4().hex[:12]}"
    rows = records.filter("head IS NOT NULL").selectExpr(
        "coalesce(series, 'warc') AS series",
        r"concat(binary(head || '\r\n\r\n'), coalesce(block, X''), binary('\r\n\r\n')) AS record",
    )
    files = rows.mapInArrow(
        partial(_write_files, prefix, compression_level),
        "uri string, series string, n_records long, n_bytes long",
    )
    return materialize(files, "archives")


def _write_files(
    prefix: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    fs, path = open_filesystem(prefix)
    format_suffix = f"-{task.partitionId():05d}.{{}}.gz".format
    temp_suffix = f".{task.taskAttemptId()}.open"
    streams, counts = {}, {}
    for batch in batches:
        for series, record in zip(batch["series"].to_pylist(), batch["record"]):
            if series not in streams:
                fs.create_dir(path.rpartition("/")[0])
                temp_path = path + format_suffix(series) + temp_suffix
                streams[series] = fs.open_output_stream(temp_path, None, _BATCH_BYTES)
            streams[series].write(zlib.compress(record.as_buffer(), level, wbits=31))
            counts[series] = counts.get(series, 0) + 1
    for series, stream in streams.items():
        size = stream.tell()
        stream.close()
        fs.move(
            path + format_suffix(series) + temp_suffix, path + format_suffix(series)
        )
        row = [[prefix + format_suffix(series)], [series], [counts[series]], [size]]
        yield pa.record_batch(row, schema=_FILE_SCHEMA)


def _read_files(
    connect: FileSystemFactory, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        rows, size = [], 0
        for record in _iter_file_records(connect, uri):
            rows.append((uri, *record))
            if (size := size + sum(map(len, filter(None, record)))) >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                rows, size = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)


def _iter_file_records(connect: FileSystemFactory, uri: str) -> Iterator[Record]:
    fs, path = connect(uri)
    try:
        with fs.open_input_file(path) as file:
            stream = io.BufferedReader(file, 1 << 20)
            yield from read_records(stream, file.size(), path.endswith(".gz"))
    except OSError as error:
        if not is_permanent_error(error):
            raise
        yield Record(error=f"{type(error).__name__}: {error}")
