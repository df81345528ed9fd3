"""Lines that landed in few large files are stored so that many tasks can read them."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.plans import loader
from starloom.sources import trips


def test_lines_of_one_file_are_stored_in_parts(spark, monkeypatch):
    monkeypatch.setattr(trips, "LINES_PER_FILE", 10)
    lines = spark.range(95).coalesce(1).withColumn("source_file", F.lit("landing/trips_2025-01/a.parquet"))
    stored = trips.stored_in_parts(lines)
    assert len(stored.inputFiles()) == 10
    assert sorted(stored.collect()) == sorted(lines.collect())


def test_only_lines_in_few_parts_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(loader, "LINES_PER_FILE", 10)
    assert loader.parts_to_deal_out(spark.range(0, 800, 1, 16)) == 0
    assert loader.parts_to_deal_out(spark.range(0, 800, 1, 1)) == 81
    assert loader.parts_to_deal_out(spark.range(0)) == 0
