"""Monthly incremental loads of landed trip lines into the warehouse.

Order of one period's load: ledger check; gather the members that the period's
prepared lines use; append new calendar members, new location versions at the load
time, and new vendors; re-read the dimensions; check raw keys and that every
key resolves; replace the period's fact partition, then its rejected lines;
append the ledger row last. Every step is idempotent, so a load stopped
anywhere before its ledger row is simply run again. The same steps load a period
again when its files were republished.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.periods import default_load_time, in_period
from starloom.operators.cleaning import fact_lines, prepare_trips, quarantine_rejected_trips
from starloom.operators.dimensions import (
    location_stage,
    new_members,
    trip_timestamps,
    vendor_dimension,
    with_calendar,
)
from starloom.operators.facts import (
    current_location_keys,
    file_offsets,
    load_violations,
    loaded_members,
    missing_datetime_members,
    shape_facts,
)
from starloom.operators.history import scd2_new_versions
from starloom.plans.warehouse import REJECTED_TABLE, Warehouse
from starloom.schema import DATETIME_DIM_SCHEMA, LOCATION_VERSION_SCHEMA
from starloom.sources.trips import LINES_PER_FILE, with_period
from starloom.sources.zones import default_publication, scan_zone_lookup

# Steps after which a load can be stopped on purpose, to rehearse recovery.
STEPS = ("datetimes", "locations", "vendors", "facts")


class LoadInterrupted(RuntimeError):
    """Raised when a load is stopped on purpose after a given step."""


class LoadRejected(RuntimeError):
    """Raised when a period's data may not be loaded; nothing of its facts is written."""


def empty_lookup(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "location_id int, borough string, zone string, service_zone string")


def lookup_for(spark: SparkSession, snapshots: DataFrame, year: int, month: int, published_on=None) -> DataFrame:
    pub = published_on if published_on is not None else default_publication(spark, snapshots, year, month)
    if pub is None:
        return empty_lookup(spark)
    return scan_zone_lookup(snapshots, pub)


def _check_history_time(wh: Warehouse, load_time: dt.datetime) -> None:
    latest = wh.table("location_versions").agg(F.max("valid_from").alias("m")).first()["m"]
    if latest is not None and latest > load_time:
        raise LoadRejected(f"load time {load_time} is earlier than stored history ({latest})")


def load_month(
    wh: Warehouse,
    lines: DataFrame,
    snapshots: DataFrame,
    year: int,
    month: int,
    load_time: dt.datetime | None = None,
    published_on=None,
    stop_after: str | None = None,
    reload: bool = False,
) -> bool:
    """Load one period; returns False when the ledger already holds it.

    With ``reload`` the period is loaded again although the ledger holds it: its
    facts are replaced whole once the new ones are written, and keep the location
    versions known at the load time. Members that only the old lines used stay.

    ``lines`` are all landed lines (any periods); the period's lines are those
    whose source_file names it. ``stop_after`` names a step of STEPS after
    which the load raises LoadInterrupted, for recovery drills.
    """
    spark = wh.spark
    if not reload and wh.month_already_loaded(year, month):
        return False
    t = load_time or default_load_time(year, month)
    period_lines = lines.filter(in_period(F.col("source_file"), year, month))
    prepared = prepare_trips(period_lines)
    if parts := parts_to_deal_out(period_lines):
        prepared = prepared.repartition(parts, "source_file", "source_row").persist(StorageLevel.MEMORY_AND_DISK)
    # All that the steps below ask about members: a few rows for each pair of zones, and the distinct timestamps.
    seen = loaded_members(prepared).coalesce(1).persist()
    stamps = trip_timestamps(prepared).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run_concurrently(seen.count, stamps.count)  # fills both, so that steps running at once don't wait for each other
        if not reload:
            _check_history_time(wh, t)
        lookup = lookup_for(spark, snapshots, year, month, published_on)

        # Null natural keys are never staged as members (they would survive
        # the anti joins on every run); the checks below reject such a period.
        def add_datetimes():
            members = stamps.filter(F.col("full_datetime").isNotNull())
            new_dt = with_calendar(new_members(members, wh.table("datetime_dim"), "full_datetime"))
            wh.append("datetime_dim", new_dt.select(*[f.name for f in DATETIME_DIM_SCHEMA.fields]), sort_by="full_datetime")

        def add_locations():
            stage = location_stage(seen, lookup).filter(F.col("location_id").isNotNull())
            opened = scd2_new_versions(stage, wh.location_dim(known_at=t), t, stored=wh.table("location_versions"))
            wh.append("location_versions", opened.select(*[f.name for f in LOCATION_VERSION_SCHEMA.fields]))

        def add_vendors():
            vendors = vendor_dimension(seen).filter(F.col("vendor_id").isNotNull())
            wh.append("vendor_dim", new_members(vendors, wh.table("vendor_dim"), "vendor_id"))

        steps = [("datetimes", add_datetimes), ("locations", add_locations), ("vendors", add_vendors)]
        if stop_after is None:
            # The calendar is independent of locations and vendors, which come from the same small table.
            run_concurrently(add_datetimes, lambda: (add_locations(), add_vendors()))
        else:
            for name, fn in steps:
                fn()
                _maybe_stop(stop_after, name)

        current = current_location_keys(wh.location_dim(known_at=t))
        violations, missing = run_concurrently(
            lambda: load_violations(seen, current),
            lambda: missing_datetime_members(stamps, wh.table("datetime_dim")),
        )
        bad = {k: v for k, v in violations.items() if v}
        if missing:
            bad["missing_datetime_members"] = missing
        if bad:
            raise LoadRejected(f"{year}-{month:02d} cannot be loaded: {bad}")

        offsets = file_offsets(period_lines.select("source_file", "source_row"))
        facts = shape_facts(fact_lines(prepared), year, month, offsets, current)
        wh.write_fact_partition(facts, year, month)
        _maybe_stop(stop_after, "facts")
        wh.write_period(REJECTED_TABLE, quarantine_rejected_trips(period_lines), year, month)

        wh.mark_month_loaded(year, month, t)
        return True
    finally:
        for kept in (seen, stamps, prepared):
            kept.unpersist()


def parts_to_deal_out(lines: DataFrame) -> int:
    """Parts to deal lines out to when they lie in so few that a few tasks would do most of each step's work, else 0.

    Lines that many tasks can read are cheaper to read again for each step than to deal out and keep.
    """
    stored = lines.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"))
    largest, count = stored.agg(F.coalesce(F.max("n"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    tasks = lines.sparkSession.sparkContext.defaultParallelism
    return max(tasks, count // LINES_PER_FILE + 1) if largest > 2 * max(LINES_PER_FILE, count / tasks) else 0


def run_concurrently(*fns):
    """Run independent driver-side steps (each submitting its own Spark jobs) in parallel; return their results in order."""
    with ThreadPoolExecutor(max_workers=len(fns)) as pool:
        futures = [pool.submit(fn) for fn in fns]
        return [f.result() for f in futures]


def _maybe_stop(stop_after: str | None, step: str) -> None:
    if stop_after == step:
        raise LoadInterrupted(f"stopped after {step}")


def pending_periods(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Periods with landed lines and no ledger row: year, month, file_count, line_count."""
    per = (
        with_period(lines.select("source_file"))
        .groupBy("year", "month")
        .agg(F.countDistinct("source_file").alias("file_count"), F.count(F.lit(1)).alias("line_count"))
    )
    return per.join(ledger.select("year", "month").distinct(), ["year", "month"], "left_anti")


def pending_period_list(lines: DataFrame, ledger: DataFrame) -> list[tuple[int, int]]:
    """Pending periods, oldest first. One row per period, so this list is small."""
    rows = pending_periods(lines, ledger).select("year", "month").orderBy("year", "month").collect()
    return [(r["year"], r["month"]) for r in rows]


def incremental_load(
    wh: Warehouse,
    lines: DataFrame,
    snapshots: DataFrame,
    stop_in: tuple[int, int] | None = None,
    stop_after: str | None = None,
) -> list[tuple[int, int]]:
    """Load every pending period in month order; returns the periods loaded by this run."""
    done = []
    for year, month in pending_period_list(lines, wh.ledger()):
        stop = stop_after if stop_in == (year, month) else None
        if load_month(wh, lines, snapshots, year, month, stop_after=stop):
            done.append((year, month))
    return done


def new_warehouse(spark: SparkSession, root: str, ledger: DataFrame | None, history: DataFrame | None = None) -> Warehouse:
    """A warehouse at root, created if absent; a new one takes over the rows of ``ledger`` and the versions of ``history``."""
    wh = Warehouse(spark, root)
    if not wh.exists():
        wh.setup(ledger, history)
    else:
        wh.setup()
    return wh
