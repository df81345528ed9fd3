"""Small Arrow batches for steps that send whole texts to Python workers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1_000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside hold at most TEXTS_PER_BATCH texts at once in each task and its worker.

    The session's own setting is put back afterwards.
    """
    before = spark.conf.get(_ROWS_PER_BATCH)
    spark.conf.set(_ROWS_PER_BATCH, str(TEXTS_PER_BATCH))
    try:
        yield
    finally:
        spark.conf.set(_ROWS_PER_BATCH, before)
