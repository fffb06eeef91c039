"""Tables in an external SQL warehouse, accessed over JDBC."""

import os
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sinks.publish import make_idempotency_token
from tallyloom.sinks.statements import Connection, connect
from tallyloom.workspace import is_local_mode

URL_CONFIG_KEY = "spark.tallyloom.warehouse.url"
SCHEMA_CONFIG_KEY = "spark.tallyloom.warehouse.schema"
_EMBEDDED_URL = "jdbc:derby:memory:tallyloom;create=true"
_JDBC_BATCH_SIZE = 10_000
_MAX_ATTEMPTS = 3
# Name suffixes of the staging table while it is loading and once it is committed.
_STAGING = "_tallyloom_staging"
_READY = "_tallyloom_ready"
# Name suffix of the table that logs append idempotency tokens since the last overwrite.
_APPEND_LOG_TABLE = "_tallyloom_appends"


@dataclass(frozen=True)
class WarehouseTable:
    """A warehouse table, created on first write with the JDBC dialect's default column types.

    Writing requires privileges to create, rename and drop tables in the same schema.

    Attributes:
        url: JDBC URL of the warehouse.
        table: Name of the table.
        schema: Database schema containing the table, or None for the user's default.
        connections: Maximum number of concurrent JDBC connections.
        options: Extra options for Spark's JDBC source, such as ``user`` and ``password``.
    """

    url: str = field(repr=False)
    table: str
    schema: str | None = None
    connections: int = 32
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __str__(self) -> str:
        return f"warehouse table {self._full_name}"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read a monthly table in parallel, partitioning the JDBC scan on ``month_number``."""
        with self._connect(spark) as connection:
            ready = self._sibling(_READY)
            source = ready if connection.columns(ready._full_name) else self
        partition_options = {
            "partitionColumn": "month_number",
            "lowerBound": 1,
            "upperBound": 13,
        }
        options = source._options(min(self.connections, 12))
        return spark.read.format("jdbc").options(**partition_options | options).load()

    def write(self, df: DataFrame, mode: str = "overwrite") -> None:
        """Atomically overwrite or append to the table, writing each row exactly once.

        Data is loaded into a staging table first, so a failed write leaves existing rows intact.
        An overwrite commits by renaming the staging table, which ``read`` uses from then on, and
        swaps it in with a single transaction. If the warehouse cannot roll back a ``DROP``, an
        interruption may leave the swap incomplete; the next write finishes it.
        """
        if mode == "append":
            self.append(df)
            return
        spark = df.sparkSession
        staging = self._sibling(_STAGING)
        ready = self._sibling(_READY)
        self.recover(spark)
        staging._fill(df)
        with self._connect(spark) as connection:
            connection.run(connection.renaming(staging._full_name, ready._full_name))
        self.recover(spark)

    def append(self, df: DataFrame, key: str | None = None) -> bool:
        """Append atomically. Skip and return False if the idempotency ``key`` was already used.

        A single transaction inserts the staged rows and records the key in the append log.
        """
        spark = df.sparkSession
        staging = self._sibling(_STAGING)
        self.recover(spark)
        log_statements = []
        if key is not None:
            if self._has_receipt(spark, token := make_idempotency_token(key)):
                return False
            log_statements = [
                f"INSERT INTO {self._sibling(_APPEND_LOG_TABLE)._full_name} VALUES ('{token}')"
            ]
            # A rename may auto-commit, so create the target now to take the INSERT path below.
            df.limit(0).write.format("jdbc").options(**self._options(1)).mode(
                "ignore"
            ).save()
        staging._fill(df)
        target_name = self._full_name
        staging_name = staging._full_name
        with self._connect(spark) as connection:
            if target_columns := connection.columns(target_name):
                staging_columns = connection.columns(staging_name)
                insert_columns = ", ".join(
                    target_columns.get(name, quoted)
                    for name, quoted in staging_columns.items()
                )
                select_sql = (
                    f"SELECT {', '.join(staging_columns.values())} FROM {staging_name}"
                )
                insert_sql = (
                    f"INSERT INTO {target_name} ({insert_columns}) {select_sql}"
                )
                connection.run(
                    insert_sql, *log_statements, f"DROP TABLE {staging_name}"
                )
            else:
                # If the target exists but was briefly unreachable, this fails without data loss.
                connection.run(
                    connection.renaming(staging_name, target_name), *log_statements
                )
        return True

    def recover(self, spark: SparkSession) -> None:
        """Complete a committed overwrite, if any, by swapping in the ready table."""
        target_name = self._full_name
        ready_name = self._sibling(_READY)._full_name
        with self._connect(spark) as connection:
            if connection.columns(ready_name):
                stale_tables = filter(
                    connection.columns,
                    (self._sibling(_APPEND_LOG_TABLE)._full_name, target_name),
                )
                drop_statements = [f"DROP TABLE {name}" for name in stale_tables]
                connection.run(
                    *drop_statements, connection.renaming(ready_name, target_name)
                )

    def _has_receipt(self, spark: SparkSession, token: str) -> bool:
        """Return whether ``token`` is in the append log, creating the log table on first use."""
        log_table = self._sibling(_APPEND_LOG_TABLE)._full_name
        with self._connect(spark) as connection:
            if not connection.columns(log_table):
                connection.run(
                    f"CREATE TABLE {log_table} (receipt CHAR({len(token)}) NOT NULL)"
                )
            return connection.has_rows(
                f"SELECT 1 FROM {log_table} WHERE receipt = '{token}'"
            )

    def _fill(self, df: DataFrame) -> None:
        """Load ``df`` into this table, overwriting any data left by an earlier attempt.

        Each task is one transaction, so a lost executor's rows are rolled back and rewritten. An
        executor lost just after committing would produce duplicates, so the row count is validated
        and the load is retried on a mismatch.
        """
        writer = df.write.format("jdbc").options(**self._options(self.connections))
        expected_count = df.count()
        for _ in range(_MAX_ATTEMPTS):
            writer.option("truncate", False).mode("overwrite").save()
            if (actual_count := self._count(df.sparkSession)) == expected_count:
                return
        raise RuntimeError(
            f"{self} holds {actual_count} rows instead of {expected_count}"
        )

    def _sibling(self, suffix: str) -> Self:
        """Return a copy with ``suffix`` added to the table name, inside any identifier quotes."""
        stem = self.table.rstrip('"`]')
        return replace(self, table=stem + suffix + self.table.removeprefix(stem))

    def _connect(self, spark: SparkSession) -> AbstractContextManager[Connection]:
        return connect(spark, self.url, self.options)

    @property
    def _full_name(self) -> str:
        return f"{self.schema}.{self.table}" if self.schema else self.table

    def _count(self, spark: SparkSession) -> int:
        count_options = {
            "dbtable": f"(SELECT COUNT(*) AS row_count FROM {self._full_name}) counted"
        }
        (count,) = (
            spark.read.format("jdbc")
            .options(**self._options(1) | count_options)
            .load()
            .first()
        )
        return int(count)

    def _options(self, num_partitions: int) -> dict:
        return {
            "url": self.url,
            "dbtable": self._full_name,
            "numPartitions": num_partitions,
            "batchsize": _JDBC_BATCH_SIZE,
            "fetchsize": _JDBC_BATCH_SIZE,
            **self.options,
        }


def get_warehouse_table(spark: SparkSession, table: str) -> WarehouseTable:
    """Return a table in the warehouse specified by the session config.

    If no URL is configured, a local session falls back to an embedded in-memory Derby database.
    That is only suitable for experimentation, since remote executors cannot access it.
    """
    schema = spark.conf.get(SCHEMA_CONFIG_KEY, None)
    if url := spark.conf.get(URL_CONFIG_KEY, None):
        return WarehouseTable(url, table, schema)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {URL_CONFIG_KEY} to a warehouse that all executors can reach"
        )
    spark._jvm.System.getProperties().putIfAbsent("derby.stream.error.file", os.devnull)
    return WarehouseTable(_EMBEDDED_URL, table, schema, connections=2)
