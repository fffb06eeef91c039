"""Fault injection helpers that abort a write without cleanup, and test data for those writes."""

import shutil
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.builders import make_df, make_income_row, month

# Call indexes of the four move operations that a write performs, in order.
RECORD, MARK, ROWS, NOTE = range(4)


class SimulatedCrash(BaseException):
    pass


@contextmanager
def crash_at(owner, method, call, last_act=lambda *args: None):
    """Crash the block at the given zero-based call of a method, running ``last_act`` in its place."""
    original = getattr(owner, method)
    call_counter = count()

    def crashing_method(*args):
        if next(call_counter) < call:
            return original(*args)
        last_act(*args)
        raise SimulatedCrash

    with patch.object(owner, method, crashing_method), pytest.raises(SimulatedCrash):
        yield


def move_like_an_object_store(source, target):
    """Simulate an interrupted non-atomic move: copy two part files, then delete only the first."""
    source, target = (
        Path(loc.qualified_path.removeprefix("file:")) for loc in (source, target)
    )
    first, second, _, *_ = sorted(source.rglob("part-*"))
    for file in (first, second):
        (target / file.relative_to(source)).parent.mkdir(parents=True, exist_ok=True)
        shutil.copy(file, target / file.relative_to(source))
    first.unlink()


def income(spark, state, month_offsets):
    rows = [
        make_income_row(state, month(offset), offset)
        for offset in month_offsets
        for _ in range(2)
    ]
    return make_df(spark, rows, "monthly_income").coalesce(3)
