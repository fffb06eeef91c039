"""Test that helpers run in Python workers do not require tallyloom to be installed there."""

import subprocess
import sys
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle

from tallyloom.sources import workbooks
from tests.builders import build_income_report

WORKER_SCRIPT = """
import pickle, sys
sys.modules["tallyloom"] = None
decode, batch = pickle.load(sys.stdin.buffer)
print([decoded.to_pylist() for decoded in decode([batch])])
"""


def test_decoder_runs_on_worker_without_library_installed():
    decode = partial(workbooks._decode_files, "income")
    content = build_income_report(("Abia", 1))
    batch = pa.RecordBatch.from_pylist(
        [{"source_path": "x", "content": content, "base": None}]
    )
    payload = cloudpickle.dumps((decode, batch))
    result = subprocess.run(
        [sys.executable, "-c", WORKER_SCRIPT], input=payload, capture_output=True
    )
    assert b"Abia" in result.stdout, result.stderr.decode()
