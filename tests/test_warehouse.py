"""Warehouse state: repeated, resumed and streamed loads, and the derived star."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans.loader import LoadInterrupted, STEPS, incremental_load, new_warehouse
from starloom.plans.star import Star, derive_star
from starloom.plans.warehouse import Warehouse
from starloom.schema import FACT_COLUMNS, RAW_TRIP_SCHEMA
from starloom.sources.trips import read_published_files
from starloom.streaming.trip_stream import stream_trip_files

LEDGER = "year int, month int, loaded_at timestamp_ntz"


def fresh_root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"


def trip_row(file: str, row: int, pickup: dt.datetime, pu: int, do: int, vendor: int = 1, rate: int = 1):
    return (
        vendor, pickup, pickup + dt.timedelta(minutes=10), 1, 2.0, rate, "N", pu, do, 1,
        10.0, 0.0, 0.5, 2.0, 0.0, 1.0, 13.5, 2.5, 0.0, 0.75, file, row,
    )


@pytest.fixture(scope="module")
def tiny(spark):
    """Three monthly files; the lookup renames zone 2 in its second publication."""
    f1, f2, f3 = (f"landing/trips_2025-0{m}/part-0.parquet" for m in (1, 2, 3))
    rows = [
        trip_row(f1, 0, dt.datetime(2025, 1, 5, 8), 1, 2),
        trip_row(f1, 1, dt.datetime(2025, 1, 5, 8), 1, 2),  # repeated trip: loads twice
        trip_row(f1, 2, dt.datetime(2025, 1, 6, 9), 3, 1, rate=99),  # no fact, but its members load
        trip_row(f2, 0, dt.datetime(2025, 1, 31, 23), 2, 4, vendor=6),  # late trip of the February file
        trip_row(f3, 0, dt.datetime(2025, 3, 2, 7), 2, 1),
    ]
    lines = spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
    snaps = spark.createDataFrame(
        [
            (dt.date(2024, 12, 20), 1, "A", "One", "Z"),
            (dt.date(2024, 12, 20), 2, "A", "Two", "Z"),
            (dt.date(2024, 12, 20), 3, "B", "N/A", "Z"),
            (dt.date(2025, 2, 10), 1, "A", "One", "Z"),
            (dt.date(2025, 2, 10), 2, "A", "Two II", "Z"),
            (dt.date(2025, 2, 10), 3, "B", "Three", "Z"),
        ],
        "published_on date, locationid int, borough string, zone string, service_zone string",
    )
    ledger = spark.createDataFrame([(2024, 12, dt.datetime(2025, 1, 1, 1))], LEDGER)
    return lines, snaps, ledger


def fact_rows(df):
    return sorted(tuple(r) for r in df.select(*FACT_COLUMNS).collect())


def test_load_twice_changes_nothing_and_matches_derived_star(spark, tiny):
    lines, snaps, ledger = tiny
    wh = new_warehouse(spark, fresh_root(), ledger)
    assert incremental_load(wh, lines, snaps) == [(2025, 1), (2025, 2), (2025, 3)]
    first = fact_rows(wh.facts())
    assert len(first) == 4
    assert incremental_load(wh, lines, snaps) == []
    assert fact_rows(wh.facts()) == first
    star = derive_star(spark, lines, snaps, ledger)
    assert fact_rows(star.facts) == first
    stored = Star.from_warehouse(wh)
    for name in ("location_dim", "datetime_dim", "vendor_dim"):
        assert sorted(getattr(stored, name).collect()) == sorted(getattr(star, name).collect()), name
    # Zone 2 was renamed for March: two versions, and January facts keep the first.
    versions = stored.location_dim.filter("location_id = 2").orderBy("valid_from").collect()
    assert [v["zone"] for v in versions] == ["Two", "Two II"]
    jan = wh.facts().filter("load_month = 1").select("pickup_location_sk", "dropoff_location_sk").distinct().collect()
    assert jan[0]["dropoff_location_sk"] == versions[0]["location_sk"]
    assert stored.vendor_dim.filter("vendor_id = 6").first()["vendor_name"] == "Unknown"
    assert stored.ledger.count() == 4


@pytest.mark.parametrize("step", STEPS)
def test_resume_after_stop_equals_clean_load(spark, tiny, step):
    lines, snaps, ledger = tiny
    clean = new_warehouse(spark, fresh_root(), ledger)
    incremental_load(clean, lines, snaps)
    wh = new_warehouse(spark, fresh_root(), ledger)
    with pytest.raises(LoadInterrupted):
        incremental_load(wh, lines, snaps, stop_in=(2025, 2), stop_after=step)
    again = Warehouse(spark.newSession(), wh.root)
    incremental_load(again, lines, snaps)
    assert fact_rows(again.facts()) == fact_rows(clean.facts())
    assert again.ledger().groupBy("year", "month").count().filter("count > 1").count() == 0
    assert again.table("datetime_dim").groupBy("full_datetime").count().filter("count > 1").count() == 0
    assert again.table("vendor_dim").groupBy("vendor_id").count().filter("count > 1").count() == 0
    assert again.location_dim().filter("is_current").groupBy("location_id").count().filter("count > 1").count() == 0


def test_empty_period_is_still_recorded(spark, tiny):
    _, snaps, ledger = tiny
    bad = spark.createDataFrame(
        [trip_row("landing/trips_2025-04/x.parquet", 0, dt.datetime(2025, 4, 2), 1, 2)], RAW_TRIP_SCHEMA
    ).withColumn("trip_distance", F.lit(0.0))
    wh = new_warehouse(spark, fresh_root(), ledger)
    assert incremental_load(wh, bad, snaps) == [(2025, 4)]
    assert wh.facts().count() == 0
    assert wh.month_already_loaded(2025, 4)


def test_rejected_period_writes_no_facts(spark, tiny):
    lines, snaps, ledger = tiny
    bad = lines.withColumn("payment_type", F.lit(7))
    wh = new_warehouse(spark, fresh_root(), ledger)
    with pytest.raises(Exception, match="bad_payment_type"):
        incremental_load(wh, bad, snaps)
    assert wh.facts().count() == 0
    assert not wh.month_already_loaded(2025, 1)


def test_warehouse_load_equals_derived_star_on_sample_tables(spark, small):
    lines = jobs.trip_lines(spark, small)
    snaps = jobs.zone_snapshots(spark, small)
    ledger = jobs.ledger_rows(spark, small)
    wh = new_warehouse(spark, fresh_root(), ledger)
    incremental_load(wh, lines, snaps)
    star = derive_star(spark, lines, snaps, ledger)
    assert fact_rows(wh.facts()) == fact_rows(star.facts)
    assert sorted(wh.location_dim().collect()) == sorted(star.location_dim.collect())
    assert wh.table("datetime_dim").count() == star.datetime_dim.count()


def test_write_fact_partition_replaces_only_its_period(spark, small):
    counts = {(r["load_year"], r["load_month"]): r["fact_count"] for r in jobs.write_fact_partition(spark, small).collect()}
    funnel = {(r["year"], r["month"]): r["fact_lines"] for r in jobs.stage_funnel_by_period(spark, small).collect()}
    assert counts == funnel


def test_a_failed_rewrite_keeps_the_stored_facts(spark, tiny):
    lines, snaps, ledger = tiny
    wh = new_warehouse(spark, fresh_root(), ledger)
    incremental_load(wh, lines, snaps)
    before = fact_rows(wh.facts())
    broken = spark.read.schema(wh.facts().schema).parquet(wh.path("trips_fact")).withColumn("trip_id", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        wh.write_fact_partition(broken, 2025, 1)
    assert fact_rows(wh.facts()) == before


def test_a_period_waits_for_all_its_files(spark, tiny, caplog):
    lines, snaps, ledger = tiny
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = new_warehouse(spark, f"{base}/wh", ledger)
    january = lines.filter("source_file LIKE '%2025-01%'")
    second = january.withColumn("source_file", F.lit("landing/trips_2025-01/part-1.parquet"))
    folders = [f"{base}/{x}" for x in ("landing", "staging", "checkpoint")]
    for part, loaded in ((january, []), (second, []), (lines.filter("source_file LIKE '%2025-02%'"), [(2025, 1)])):
        part.coalesce(1).write.mode("append").parquet(folders[0])
        assert stream_trip_files(wh, *folders, snaps) == loaded
    assert wh.facts().filter("load_month = 1").count() == 4
    january.withColumn("source_file", F.lit("landing/trips_2025-01/part-2.parquet")).coalesce(1).write.mode("append").parquet(folders[0])
    assert stream_trip_files(wh, *folders, snaps) == []
    assert "part-2.parquet arrived after its period was loaded" in caplog.text


def test_published_files_load_like_landed_lines(spark, tiny):
    lines, snaps, ledger = tiny
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = []
    for month in (1, 2, 3):
        rows = lines.filter(F.col("source_file").contains(f"2025-0{month}")).orderBy("source_row").drop("source_file", "source_row")
        paths.append(f"{base}/yellow_2025-0{month}.parquet")
        rows.withColumnRenamed("vendorid", "VendorID").toPandas().to_parquet(paths[-1], coerce_timestamps="us")
    landed, published = (new_warehouse(spark, fresh_root(), ledger) for _ in range(2))
    incremental_load(landed, lines, snaps)
    incremental_load(published, read_published_files(spark, paths), snaps)
    assert fact_rows(published.facts()) == fact_rows(landed.facts())
