"""Helpers for running vectorized code over a text column in size-limited batches."""

import ctypes
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from tallyloom.llm.arrays import get_string_buffers, slice_by_weight

# Vectorized code uses tens of bytes per input byte, so small slices also help CPU cache locality.
SLICE_BYTES = 1 << 19
_ARROW_BATCH_BYTES = 3_000_000

Columns = Mapping[str, np.ndarray | pa.Array]


def sanitized_text() -> Column:
    """Return the ``text`` column as non-null, valid UTF-8, as the vectorized code requires."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes. Values are never split or truncated."""
    return slice_by_weight(np.diff(get_string_buffers(texts)[1]) + 1, limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes of ``text``."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], limit):
            yield batch[rows]
    _release_unused_memory()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes for the rest of the session.

    Several copies of each batch are held off-heap, where executors have little memory to spare.
    """
    spark.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(_ARROW_BATCH_BYTES)
    )


def add_text_columns(
    docs: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *extra_columns: Column,
) -> DataFrame:
    """Add the columns ``compute`` derives from slices of text and ``extra_columns`` (no shuffle)."""
    output_schema = StructType.fromDDL(schema)
    names = output_schema.names

    @arrow_udf(output_schema)
    def compute_columns(*columns: pa.Array) -> pa.Array:
        results = (
            compute(*(c[rows] for c in columns)) for rows in slice_by_bytes(columns[0])
        )
        chunks = [
            pa.StructArray.from_arrays([result[n] for n in names], names)
            for result in results
        ]
        _release_unused_memory()
        return pa.concat_arrays(chunks)

    computed = compute_columns(sanitized_text(), *extra_columns)
    return docs.withColumns({name: computed[name] for name in names})


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model with cloudpickle so that executors do not need to import its class."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def _release_unused_memory() -> None:
    """Return freed memory to the OS so that reused workers don't hold memory the JVM needs."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)
