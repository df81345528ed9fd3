"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a lookup may have to be shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The JVM compiles no method with more bytes than this; it interprets them, which is several times slower.
JVM_METHOD_BYTES = 8000
_METHOD_BYTES = "spark.sql.codegen.hugeMethodLimit"


def work_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job-owned tables.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="starloom-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared work root."""
    return f"{work_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def keep_code_compiled(spark: SparkSession) -> None:
    """Have Spark run steps apart when their joint code would be too long for the JVM to compile.

    Rows of the star have so many converted columns that this happens. Spark's own limit is
    higher; a session with a lower one keeps it. The setting stays, since results are read later.
    """
    if int(spark.conf.get(_METHOD_BYTES)) > JVM_METHOD_BYTES:
        spark.conf.set(_METHOD_BYTES, str(JVM_METHOD_BYTES))


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside delete their shuffle files as soon as they end, so a long job holds only its current step's.

    Meant for steps whose result is stored; the session's own setting is put back afterwards. Steps that
    run at the same time in one session must not use it, since they share the setting.
    """
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a lookup only after checking its size; larger ones are left to a shuffle join.

    Meant for inputs that are cheap to count (small dimension tables, zone
    lookups); results of large scans are left to adaptive execution instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a result in the shared checkpoint folder and cut its lineage."""
    work_root(df.sparkSession)
    with shuffles_dropped(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # a plan of its own, which nothing else runs again
