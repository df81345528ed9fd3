"""Running totals over a stream of landed files."""

from __future__ import annotations

import os
import tempfile

from starloom import jobs
from starloom.streaming.trip_stream import stream_running_vendor_revenue


def test_many_small_files_are_read_in_one_micro_batch(spark, small):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.trip_lines(spark, small).repartition(40).write.parquet(f"{base}/landing")
    totals = stream_running_vendor_revenue(spark, f"{base}/landing", f"{base}/checkpoint")
    assert totals.count() > 1
    assert [f for f in os.listdir(f"{base}/checkpoint/commits") if not f.startswith(".")] == ["0"]
