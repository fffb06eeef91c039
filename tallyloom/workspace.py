"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.sql import text_literal
from tallyloom.session import setting
from tallyloom.storage import Location

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_tables: weakref.WeakKeyDictionary[DataFrame, Location] = (
    weakref.WeakKeyDictionary()
)
_scratch_scope: ContextVar[list[Location]] = ContextVar("scratch_scope")


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_local_mode(spark):
        return _get_local_folder()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


@functools.cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tallyloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    Location(spark, path).create_until_exit()
    return path


def create_scratch_database(spark: SparkSession) -> str:
    """Create a catalog database whose managed tables are stored in a scratch folder."""
    name = f"tallyloom_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {text_literal(create_scratch_folder(spark, 'database'))}"
    )
    return name


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    Unlike a cache, the table survives executor loss and truncates the lineage. Downstream steps also
    get column pruning and accurate size statistics for join planning. Upstream shuffle files are
    cleaned up immediately, so a multi-step job needs only as much disk as its largest step.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, prefix)
    with setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.mode("append").parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _scratch_tables[table] = Location(spark, path)
    _scratch_scope.get([]).append(_scratch_tables[table])
    return table


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. Other DataFrames are ignored."""
    for table in tables:
        if location := _scratch_tables.pop(table, None):
            location.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all tables that this thread materialized within the block or function.

    Intended for jobs that write to a sink and do not return a scratch table to their caller.
    """
    locations: list[Location] = []
    token = _scratch_scope.set(locations)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for location in locations:
            location.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for the duration of a block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
