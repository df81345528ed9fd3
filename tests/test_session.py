"""What finished steps leave on disk, and how long a compiled step may be."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from starloom.session import JVM_METHOD_BYTES, checkpointed, keep_code_compiled


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path for path in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in path}


def test_a_stored_step_drops_its_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = spark.range(10_000).withColumn("key", F.col("id") % 100).repartition(4, "key")
    stored = checkpointed(rows)
    for _ in range(50):  # the files are deleted in the background
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert stored.count() == rows.count() == 10_000


def test_code_too_long_to_compile_is_run_in_steps(spark):
    setting = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(setting)
    try:
        for limit, kept in (("65535", str(JVM_METHOD_BYTES)), ("4000", "4000")):
            spark.conf.set(setting, limit)
            keep_code_compiled(spark)
            assert spark.conf.get(setting) == kept
    finally:
        spark.conf.set(setting, before)
