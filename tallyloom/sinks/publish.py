"""Publish a DataFrame to the first sink that succeeds, falling back on failure."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

WRITE_MODES = ("overwrite", "append")


class Sink(Protocol):
    """A table that a DataFrame can be written to and read back from."""

    def write(self, df: DataFrame, mode: str = "overwrite") -> None: ...

    def append(self, df: DataFrame, key: str | None = None) -> bool: ...

    def read(self, spark: SparkSession) -> DataFrame: ...


@dataclass(frozen=True)
class PublishResult:
    """The outcome of a publish.

    Attributes:
        sink: The sink that holds the data.
        errors: Exceptions raised by the sinks tried before it.
        is_repeat: True if the append was skipped because the sink had already seen its key.
    """

    sink: Sink
    errors: tuple[Exception, ...]
    is_repeat: bool = False


def make_idempotency_token(key: str) -> str:
    """Hash an append's idempotency key into a token that is safe in paths and SQL statements."""
    return hashlib.sha256(key.encode()).hexdigest()


def validate_write_args(
    sinks: Sequence[Sink], mode: str, key: str | None = None
) -> None:
    if not sinks:
        raise ValueError("there is no sink to publish to")
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    if key is not None and mode != "append":
        raise ValueError("only an append takes a key")


def write_with_fallback(
    df: DataFrame,
    sinks: Sequence[Sink],
    mode: str = "overwrite",
    key: str | None = None,
) -> PublishResult:
    """Try each sink in order until a write succeeds, raising if the last one also fails.

    A failed sink is left with stale data, so its error is both logged and returned. An append with
    an idempotency ``key`` is applied at most once per sink, however often it is retried.
    """
    validate_write_args(sinks, mode, key)
    *preferred_sinks, fallback_sink = sinks
    errors = []

    def write_to_sink(sink: Sink) -> PublishResult:
        if key is not None:
            return PublishResult(
                sink, tuple(errors), is_repeat=not sink.append(df, key)
            )
        sink.write(df, mode)
        return PublishResult(sink, tuple(errors))

    for sink in preferred_sinks:
        try:
            return write_to_sink(sink)
        except Exception as error:
            message = str(error).partition("\n\tat ")[0]
            logger.warning("Could not write the %s, falling back: %s", sink, message)
            errors.append(error)
    return write_to_sink(fallback_sink)
