"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables (trip_records, zone_snapshots, location_versions, period_ledger as
Parquet) and returns a DataFrame.

Period parameters default to the latest landed period; load times default to
02:00 on the first day of the month after the period. Jobs that write (the
loads) create a fresh warehouse under the session's shared work folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.periods import default_load_time, in_period
from starloom.operators import cleaning, dimensions, facts, history, occupancy, quality
from starloom.plans import approximate, audit, graph, models, reports, wide
from starloom.plans.loader import LoadInterrupted, incremental_load as run_incremental_load
from starloom.plans.loader import load_month as run_load_month
from starloom.plans.loader import lookup_for, new_warehouse, pending_period_list
from starloom.plans.loader import pending_periods as pending_periods_of
from starloom.plans.star import Star, derive_star, guarded, pending_lines
from starloom.plans.warehouse import Warehouse
from starloom.schema import DROPOFF, METRIC_COLUMNS, PICKUP, RAW_TRIP_COLUMNS, ZONE_ATTRIBUTES
from starloom.session import new_work_dir
from starloom.sources import trips as trip_source
from starloom.sources import zones as zone_source


# ---- inputs ---------------------------------------------------------------
def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def trip_lines(spark: SparkSession, root: str) -> DataFrame:
    return trip_source.read_trip_lines(spark, _path(root, "trip_records"))


def zone_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return zone_source.read_zone_snapshots(spark, _path(root, "zone_snapshots"))


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_path(root, "location_versions"))


def ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_path(root, "period_ledger"))


def prepared_trips(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.prepare_trips(trip_lines(spark, root))


def latest_period(lines: DataFrame) -> tuple[int, int]:
    row = trip_source.landed_periods(lines).agg(F.max(F.struct("year", "month")).alias("p")).first()["p"]
    return row["year"], row["month"]


def _period(lines: DataFrame, year, month) -> tuple[int, int]:
    if year is None or month is None:
        return latest_period(lines)
    return int(year), int(month)


def _publications(snapshots: DataFrame) -> list:
    return [r[0] for r in zone_source.publications(snapshots).orderBy("published_on").collect()]


def _period_prepared(prepared: DataFrame, year: int, month: int) -> DataFrame:
    return prepared.filter(in_period(F.col("source_file"), year, month))


def _earlier_prepared(prepared: DataFrame, year: int, month: int) -> DataFrame:
    dated = trip_source.with_period(prepared)
    return dated.filter((F.col("year") * 100 + F.col("month")) < year * 100 + month).drop("year", "month")


def star(spark: SparkSession, root: str) -> Star:
    """The star after loading every pending period, derived in one plan."""
    return derive_star(spark, trip_lines(spark, root), zone_snapshots(spark, root), ledger_rows(spark, root))


# ---- scans and preparation ------------------------------------------------
def scan_trip_month(spark, root, year=None, month=None) -> DataFrame:
    lines = trip_lines(spark, root)
    y, m = _period(lines, year, month)
    return trip_source.scan_trip_month(spark, _path(root, "trip_records"), y, m)


def scan_zone_lookup(spark, root, published_on=None) -> DataFrame:
    snaps = zone_snapshots(spark, root)
    pub = published_on if published_on is not None else _publications(snaps)[-1]
    return zone_source.scan_zone_lookup(snaps, pub)


def source_row_count(spark, root) -> DataFrame:
    return trip_source.source_row_count(trip_lines(spark, root))


def clean_trips(spark, root) -> DataFrame:
    return cleaning.clean_trips(trip_lines(spark, root)).select(*RAW_TRIP_COLUMNS)


def trip_metrics(spark, root) -> DataFrame:
    cleaned = cleaning.clean_trips(trip_lines(spark, root))
    return cleaning.add_trip_metrics(cleaned).select("source_file", "source_row", *METRIC_COLUMNS)


def prepare_trips(spark, root) -> DataFrame:
    return prepared_trips(spark, root).select(*RAW_TRIP_COLUMNS, *METRIC_COLUMNS)


def quarantine_rejected_trips(spark, root) -> DataFrame:
    """Store every landed line that gives no fact, by period, and read the stored lines back."""
    rejected = cleaning.quarantine_rejected_trips(trip_lines(spark, root))
    stored = new_work_dir(spark, "rejected")
    trip_source.with_period(rejected).write.partitionBy("year", "month").parquet(stored)
    return spark.read.schema(rejected.schema).parquet(stored).select(*rejected.columns)


def stage_funnel_by_period(spark, root) -> DataFrame:
    return quality.stage_funnel_by_period(trip_lines(spark, root))


def late_trip_report(spark, root) -> DataFrame:
    return quality.late_trip_report(trip_lines(spark, root))


def duplicate_trip_report(spark, root) -> DataFrame:
    return quality.duplicate_trip_report(trip_lines(spark, root))


def column_quality_profile(spark, root) -> DataFrame:
    return quality.column_quality_profile(trip_lines(spark, root))


def speed_clamp_report(spark, root) -> DataFrame:
    return quality.speed_clamp_report(prepared_trips(spark, root))


# ---- dimensions and history -----------------------------------------------
def datetime_dimension(spark, root) -> DataFrame:
    return dimensions.datetime_dimension(prepared_trips(spark, root))


def vendor_dimension(spark, root) -> DataFrame:
    return dimensions.vendor_dimension(prepared_trips(spark, root))


def _stage(spark, root, year, month, published_on) -> DataFrame:
    lines = trip_lines(spark, root)
    y, m = _period(lines, year, month)
    lookup = lookup_for(spark, zone_snapshots(spark, root), y, m, published_on)
    return dimensions.location_stage(_period_prepared(cleaning.prepare_trips(lines), y, m), lookup)


def location_stage(spark, root, year=None, month=None, published_on=None) -> DataFrame:
    return _stage(spark, root, year, month, published_on)


def new_datetimes(spark, root, year=None, month=None) -> DataFrame:
    lines = trip_lines(spark, root)
    y, m = _period(lines, year, month)
    prepared = cleaning.prepare_trips(lines)
    seen = dimensions.trip_timestamps(_earlier_prepared(prepared, y, m))
    cand = dimensions.trip_timestamps(_period_prepared(prepared, y, m))
    members = dimensions.with_calendar(dimensions.new_members(cand, seen, "full_datetime"))
    return members.select(*[c for c in dimensions.DATETIME_COLUMNS if c != "datetime_id"])


def new_vendors(spark, root, year=None, month=None) -> DataFrame:
    lines = trip_lines(spark, root)
    y, m = _period(lines, year, month)
    prepared = cleaning.prepare_trips(lines)
    seen = dimensions.vendor_members(_earlier_prepared(prepared, y, m))
    cand = dimensions.vendor_dimension(_period_prepared(prepared, y, m))
    return dimensions.new_members(cand, seen, "vendor_id")


def scd2_classify(spark, root, year=None, month=None, published_on=None) -> DataFrame:
    stage = _stage(spark, root, year, month, published_on)
    return history.scd2_classify(stage, stored_history(spark, root)).select("location_id", "change", "current_sk")


def _load_time(spark, root, year, month, load_time) -> dt.datetime:
    if load_time is not None:
        return load_time
    y, m = _period(trip_lines(spark, root), year, month)
    return default_load_time(y, m)


def scd2_apply(spark, root, year=None, month=None, published_on=None, load_time=None) -> DataFrame:
    stage = _stage(spark, root, year, month, published_on)
    t = _load_time(spark, root, year, month, load_time)
    return history.scd2_apply(stage, stored_history(spark, root), t)


def current_locations(spark, root) -> DataFrame:
    return history.current_locations(stored_history(spark, root))


def replay_zone_snapshots(spark, root) -> DataFrame:
    """History rebuilt by applying every publication in date order at its date's midnight."""
    lines = zone_source.clean_zone_lines(zone_snapshots(spark, root)).transform(zone_source.unknown_filled)
    stages = lines.select("location_id", *ZONE_ATTRIBUTES, F.col("published_on").cast("timestamp_ntz").alias("valid_from"))
    return history.versions_from_stages(history.history_from_stages(stages, "valid_from"), "valid_from")


def zone_snapshot_diff(spark, root, old_published_on=None, new_published_on=None) -> DataFrame:
    snaps = zone_snapshots(spark, root)
    if old_published_on is None or new_published_on is None:
        pubs = _publications(snaps)
        old_published_on, new_published_on = pubs[-2], pubs[-1]
    return history.zone_snapshot_diff(
        zone_source.scan_zone_lookup(snaps, old_published_on), zone_source.scan_zone_lookup(snaps, new_published_on)
    )


def location_history_check(spark, root) -> DataFrame:
    return history.location_history_check(stored_history(spark, root))


def zone_change_log(spark, root) -> DataFrame:
    return history.zone_change_log(stored_history(spark, root))


def unknown_zone_trips(spark, root) -> DataFrame:
    lines = trip_lines(spark, root)
    snaps = zone_snapshots(spark, root)
    periods = trip_source.landed_periods(lines)
    pubs = zone_source.publication_for_periods(periods, snaps)
    listed = pubs.join(zone_source.clean_zone_lines(zone_source.used_publications(snaps, pubs)), "published_on").select("year", "month", "location_id")
    return quality.unknown_zone_trips(cleaning.prepare_trips(lines), listed)


# ---- keys and facts -------------------------------------------------------
def map_surrogate_keys(spark, root, year=None, month=None) -> DataFrame:
    lines = trip_lines(spark, root)
    y, m = _period(lines, year, month)
    prepared = cleaning.prepare_trips(lines)
    return facts.map_surrogate_keys(
        _period_prepared(prepared, y, m), dimensions.datetime_dimension(prepared), stored_history(spark, root)
    )


def check_keys_resolved(spark, root, year=None, month=None) -> DataFrame:
    y, m = _period(trip_lines(spark, root), year, month)
    return facts.check_keys_resolved(map_surrogate_keys(spark, root, y, m), y, m)


def build_fact(spark, root, year=None, month=None, published_on=None, load_time=None) -> DataFrame:
    """A period's fact rows against the stored history updated with the period's stage; nothing is written."""
    lines = trip_lines(spark, root)
    y, m = _period(lines, year, month)
    t = _load_time(spark, root, y, m, load_time)
    prepared = cleaning.prepare_trips(lines)
    period = _period_prepared(prepared, y, m)
    stage = _stage(spark, root, y, m, published_on)
    updated = history.scd2_apply(stage, stored_history(spark, root), t)
    current = facts.current_location_keys(updated)
    # The calendar holds every timestamp of these lines, so only a missing one has no key.
    unresolved = facts.with_location_keys(period, current).agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in (PICKUP, DROPOFF, "pickup_location_sk", "dropoff_location_sk")]
    ).first().asDict()
    if any(unresolved.values()):
        raise ValueError(f"period {y}-{m:02d} has lines without a key: {unresolved}")
    offsets = facts.file_offsets(_period_prepared(lines, y, m).select("source_file", "source_row"))
    return facts.shape_facts(cleaning.fact_lines(period), y, m, offsets, current)


def conform_fact_types(spark, root) -> DataFrame:
    return facts.conform_fact_types(cleaning.fact_lines(prepared_trips(spark, root)))


# ---- the warehouse ---------------------------------------------------------
def _warehouse(spark, root) -> Warehouse:
    return new_warehouse(spark, new_work_dir(spark, "warehouse"), ledger_rows(spark, root))


def month_already_loaded(spark, root, year=None, month=None) -> DataFrame:
    y, m = _period(trip_lines(spark, root), year, month)
    hits = ledger_rows(spark, root).filter((F.col("year") == y) & (F.col("month") == m))
    return hits.agg((F.count(F.lit(1)) > 0).alias("already_loaded")).select(
        F.lit(y).cast("int").alias("year"), F.lit(m).cast("int").alias("month"), "already_loaded"
    )


def pending_periods(spark, root) -> DataFrame:
    return pending_periods_of(trip_lines(spark, root), ledger_rows(spark, root))


def mark_month_loaded(spark, root, year=None, month=None, loaded_at=None) -> DataFrame:
    y, m = _period(trip_lines(spark, root), year, month)
    wh = _warehouse(spark, root)
    wh.mark_month_loaded(y, m, loaded_at or default_load_time(y, m))
    return wh.ledger()


def load_month(spark, root, year=None, month=None) -> DataFrame:
    """Load one period on top of the warehouse left by loading the earlier pending periods."""
    lines = trip_lines(spark, root)
    snaps = zone_snapshots(spark, root)
    y, m = _period(lines, year, month)
    wh = _warehouse(spark, root)
    for py, pm in pending_period_list(lines, wh.ledger()):
        if (py, pm) < (y, m):
            run_load_month(wh, lines, snaps, py, pm)
    if not run_load_month(wh, lines, snaps, y, m):
        return spark.createDataFrame([], wh.facts().schema)
    return wh.facts().filter((F.col("load_year") == y) & (F.col("load_month") == m))


def incremental_load(spark, root) -> DataFrame:
    wh = _warehouse(spark, root)
    run_incremental_load(wh, trip_lines(spark, root), zone_snapshots(spark, root))
    return wh.facts()


def resume_after_failure(spark, root, stop_in=None, stop_after="facts") -> DataFrame:
    """Stop a load after a write and before its ledger row, then rerun it in a new session."""
    lines = trip_lines(spark, root)
    snaps = zone_snapshots(spark, root)
    wh = _warehouse(spark, root)
    periods = pending_period_list(lines, wh.ledger())
    target = stop_in or (periods[len(periods) // 2] if periods else None)
    try:
        run_incremental_load(wh, lines, snaps, stop_in=target, stop_after=stop_after)
    except LoadInterrupted:
        pass
    fresh = spark.newSession()
    wh2 = new_warehouse(fresh, wh.root, None)
    run_incremental_load(wh2, trip_lines(fresh, root), zone_snapshots(fresh, root))
    return wh2.facts()


def write_fact_partition(spark, root, rewrite=None) -> DataFrame:
    """Load every pending period, then write one period's facts again; count rows per partition."""
    lines = trip_lines(spark, root)
    wh = _warehouse(spark, root)
    periods = pending_period_list(lines, wh.ledger())
    run_incremental_load(wh, lines, zone_snapshots(spark, root))
    if periods:
        y, m = rewrite or periods[(len(periods) - 1) // 2]
        rows = star(spark, root).facts.filter((F.col("load_year") == y) & (F.col("load_month") == m))
        wh.write_fact_partition(rows, y, m)
    return wh.facts().groupBy("load_year", "load_month").agg(F.count(F.lit(1)).alias("fact_count"))


def _loaded(spark, root, history: DataFrame | None = None) -> Warehouse:
    """A new warehouse with every pending period loaded."""
    wh = new_warehouse(spark, new_work_dir(spark, "warehouse"), ledger_rows(spark, root), history)
    run_incremental_load(wh, trip_lines(spark, root), zone_snapshots(spark, root))
    return wh


def check_constraints(spark, root) -> DataFrame:
    """Load every pending period, then check the tables as they are stored."""
    return quality.check_constraints(Star.from_warehouse(_loaded(spark, root)))


def repair_location_history(spark, root) -> DataFrame:
    """Store the location history in a new warehouse and read it back repaired."""
    return new_warehouse(spark, new_work_dir(spark, "warehouse"), None, stored_history(spark, root)).location_dim()


def take_over_warehouse(spark, root) -> DataFrame:
    """Go on from the location history and ledger of earlier loads; returns the history after all pending periods."""
    return _loaded(spark, root, stored_history(spark, root)).location_dim()


def trip_wide_table(spark, root) -> DataFrame:
    return wide.trip_wide_table(star(spark, root))


def peak_trips_under_way(spark, root) -> DataFrame:
    return occupancy.peak_trips_under_way(cleaning.fact_lines(prepared_trips(spark, root)))


# ---- reports over the star ---------------------------------------------------
def trips_by_borough_time_of_day(spark, root) -> DataFrame:
    return reports.trips_by_borough_time_of_day(star(spark, root))


def hourly_demand_by_zone(spark, root) -> DataFrame:
    return reports.hourly_demand_by_zone(star(spark, root))


def weekday_weekend_profile(spark, root) -> DataFrame:
    return reports.weekday_weekend_profile(star(spark, root))


def tip_rate_by_payment_type(spark, root) -> DataFrame:
    return reports.tip_rate_by_payment_type(star(spark, root))


def revenue_by_vendor_month(spark, root) -> DataFrame:
    return reports.revenue_by_vendor_month(star(spark, root))


def speed_by_hour(spark, root) -> DataFrame:
    return reports.speed_by_hour(star(spark, root))


def borough_flow_matrix(spark, root) -> DataFrame:
    return reports.borough_flow_matrix(star(spark, root))


def top_pickup_zones_by_month(spark, root) -> DataFrame:
    return reports.top_pickup_zones_by_month(star(spark, root))


def airport_trip_summary(spark, root) -> DataFrame:
    return reports.airport_trip_summary(star(spark, root))


def fare_per_mile_by_ratecode(spark, root) -> DataFrame:
    return reports.fare_per_mile_by_ratecode(star(spark, root))


def daily_revenue_moving_average(spark, root) -> DataFrame:
    return reports.daily_revenue_moving_average(star(spark, root))


def month_over_month_borough_growth(spark, root) -> DataFrame:
    return reports.month_over_month_borough_growth(star(spark, root))


def duration_percentiles_by_borough(spark, root) -> DataFrame:
    return reports.duration_percentiles_by_borough(star(spark, root))


def trips_by_zone_version(spark, root) -> DataFrame:
    return reports.trips_by_zone_version(star(spark, root))


def passenger_count_distribution(spark, root) -> DataFrame:
    return reports.passenger_count_distribution(star(spark, root))


def surcharge_revenue_by_borough(spark, root) -> DataFrame:
    return reports.surcharge_revenue_by_borough(star(spark, root))


def store_and_forward_share(spark, root) -> DataFrame:
    return reports.store_and_forward_share(star(spark, root))


# ---- estimates, samples, models and graphs ------------------------------------
def approx_distinct_timestamps(spark, root) -> DataFrame:
    return approximate.approx_distinct_timestamps(prepared_trips(spark, root))


def approx_fare_quantiles(spark, root) -> DataFrame:
    return approximate.approx_fare_quantiles(prepared_trips(spark, root))


def approx_top_routes(spark, root) -> DataFrame:
    return approximate.approx_top_routes(prepared_trips(spark, root))


def stratified_trip_sample(spark, root, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return approximate.stratified_trip_sample(prepared_trips(spark, root), fraction, seed)


def fare_estimate_model(spark, root) -> DataFrame:
    return models.fare_estimate_model(prepared_trips(spark, root))


def fare_anomaly_scores(spark, root) -> DataFrame:
    return models.fare_anomaly_scores(prepared_trips(spark, root))


def _latest_lookup(spark, root) -> DataFrame:
    snaps = zone_snapshots(spark, root)
    return zone_source.scan_zone_lookup(snaps, _publications(snaps)[-1]).transform(zone_source.unknown_filled)


def tip_propensity_model(spark, root) -> DataFrame:
    return models.tip_propensity_model(prepared_trips(spark, root), _latest_lookup(spark, root))


def trip_duration_model(spark, root) -> DataFrame:
    return models.trip_duration_model(prepared_trips(spark, root))


def zone_demand_forecast(spark, root) -> DataFrame:
    return models.zone_demand_forecast(prepared_trips(spark, root), _latest_lookup(spark, root))


def zone_flow_rank(spark, root) -> DataFrame:
    return graph.zone_flow_rank(prepared_trips(spark, root))


def period_load_summary(spark, root) -> DataFrame:
    """What each period loaded by an incremental load of the landed tables added to the star."""
    lines = trip_lines(spark, root)
    ledger = ledger_rows(spark, root)
    dated, _, _ = pending_lines(spark, lines, ledger)
    return audit.period_load_summary(guarded(cleaning.prepare_trips(dated)), derive_star(spark, lines, zone_snapshots(spark, root), ledger))
