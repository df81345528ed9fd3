"""Structured Streaming ingestion of landed trip files.

Landed files are read as a file stream, oldest first and a bounded size per
micro-batch, and written exactly once to a staging table by Spark's file sink; the stream's
checkpoint records which files are done, so a restart neither loses nor
repeats a file. Downstream work reads the staging table through the sink's
commit log:

* ``stream_trip_files`` loads each staged period into the warehouse once
  the period is complete (a file of a later period has arrived, or the
  caller declares the landing finished). The ledger skips finished periods.
* ``stream_hourly_pickups`` and ``stream_running_vendor_revenue`` keep
  running totals in a stateful streaming aggregation. There is no watermark,
  so no line is dropped for arriving late; the totals live in the query's
  state store (checkpointed with its progress) and are read back with the
  state data source, so a restart neither loses nor double-counts a line.
  Their state is bounded by hours times zones, and by vendors.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.cleaning import fact_lines, prepare_trips
from starloom.plans.loader import load_month, pending_period_list
from starloom.plans.warehouse import Warehouse, path_exists
from starloom.schema import PICKUP, RAW_TRIP_SCHEMA
from starloom.sources.trips import LINES_PER_FILE, conform_raw, with_period

log = logging.getLogger(__name__)


# Size of the files that one micro-batch reads: enough for many tasks. Each micro-batch saves the whole
# query's progress and state, so many small files are read together.
BYTES_PER_BATCH = 1 << 30


def landed_stream(spark: SparkSession, landing_dir: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Landed lines as a stream, files of a bounded size per micro-batch, oldest first."""
    return conform_raw(
        spark.readStream.schema(RAW_TRIP_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch).parquet(landing_dir)
    )


def _run_to_end(stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    q = (
        stream.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .option("maxRecordsPerFile", LINES_PER_FILE)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def stage_landed_lines(spark: SparkSession, landing_dir: str, staging_dir: str, checkpoint_dir: str) -> DataFrame:
    """Copy every newly landed line into the staging table; returns the whole staging table."""
    _run_to_end(landed_stream(spark, landing_dir), staging_dir, checkpoint_dir)
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(staging_dir)


def stream_trip_files(
    wh: Warehouse,
    landing_dir: str,
    staging_dir: str,
    checkpoint_dir: str,
    snapshots: DataFrame,
    landing_finished: bool = False,
) -> list[tuple[int, int]]:
    """Ingest new files, then load complete staged periods in month order; returns the periods loaded.

    The newest staged period counts as complete only when ``landing_finished``
    is set, since more of its files may still arrive. Files that arrive after
    their period was loaded are staged but not loaded; each is named in a warning.
    """
    before = None
    if path_exists(wh.spark, f"{staging_dir}/_spark_metadata"):
        before = {r[0] for r in wh.spark.read.schema(RAW_TRIP_SCHEMA).parquet(staging_dir).select("source_file").distinct().collect()}
    staged = stage_landed_lines(wh.spark, landing_dir, staging_dir, checkpoint_dir)
    for late in late_files(staged, wh.ledger(), before or set()):
        log.warning("%s arrived after its period was loaded", late)
    periods = pending_period_list(staged, wh.ledger())
    if periods and not landing_finished:
        newest = with_period(staged.select("source_file")).agg(F.max(F.struct("year", "month")).alias("p")).first()["p"]
        periods = [p for p in periods if p < (newest["year"], newest["month"])]
    done = []
    for year, month in periods:
        if load_month(wh, staged, snapshots, year, month):
            done.append((year, month))
    return done


def late_files(staged: DataFrame, ledger: DataFrame, known: set[str]) -> list[str]:
    """Staged files, other than the known ones, whose period the ledger already holds."""
    files = with_period(staged.select("source_file").distinct())
    loaded = files.join(ledger.select("year", "month").distinct(), ["year", "month"], "left_semi")
    return sorted(r["source_file"] for r in loaded.select("source_file").collect() if r["source_file"] not in known)


def stream_fact_lines(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """Stage prepared fact lines (rate codes 1-6) as files arrive; returns the staged fact lines."""
    facts = fact_lines(prepare_trips(landed_stream(spark, landing_dir)))
    _run_to_end(facts, sink_dir, checkpoint_dir)
    return spark.read.parquet(sink_dir)


def running_totals(spark: SparkSession, aggregated: DataFrame, checkpoint_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """Run a streaming aggregation over everything landed so far and return its totals.

    Update mode into a no-op sink: the totals are the aggregation state,
    stored in ``checkpoint_dir`` with the stream's progress and read back
    through the state data source (keys, then aggregate values in order).
    """
    q = (
        aggregated.writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    try:
        state = spark.read.format("statestore").load(checkpoint_dir)
        state.schema
    except Exception as e:
        if "STDS_COMMITTED_BATCH_UNAVAILABLE" not in str(e):
            raise
        # Nothing has landed yet: the totals are empty.
        return spark.createDataFrame([], aggregated.schema)
    # State fields are named after the aggregate buffers (two sums are both
    # "sum"), so they are renamed by position with a struct cast.
    key_type = T.StructType([T.StructField(n, f.dataType) for n, f in zip(keys, state.schema["key"].dataType.fields)])
    value_type = T.StructType([T.StructField(n, f.dataType) for n, f in zip(values, state.schema["value"].dataType.fields)])
    return state.select(F.col("key").cast(key_type).alias("k"), F.col("value").cast(value_type).alias("v")).select("k.*", "v.*")


def stream_hourly_pickups(spark: SparkSession, landing_dir: str, checkpoint_dir: str) -> DataFrame:
    """Fact lines and revenue per pickup hour and pickup zone, kept as running streaming state."""
    facts = fact_lines(prepare_trips(landed_stream(spark, landing_dir)))
    agg = facts.groupBy(F.window(F.col(PICKUP), "1 hour").start.alias("window_start"), "pulocationid").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    return running_totals(spark, agg, checkpoint_dir, ["window_start", "pulocationid"], ["trips", "revenue"])


def stream_running_vendor_revenue(spark: SparkSession, landing_dir: str, checkpoint_dir: str) -> DataFrame:
    """Running fact lines, revenue, tips and latest pickup per vendor, kept as streaming state."""
    facts = fact_lines(prepare_trips(landed_stream(spark, landing_dir)))
    agg = facts.groupBy("vendorid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
        F.max(PICKUP).alias("last_pickup"),
    )
    return running_totals(spark, agg, checkpoint_dir, ["vendorid"], ["trips", "revenue", "tips", "last_pickup"])


def hourly_pickups(fact_lines_df: DataFrame) -> DataFrame:
    """Fact lines and revenue per pickup hour window and pickup zone (batch form)."""
    return fact_lines_df.groupBy(
        F.date_trunc("hour", F.col(PICKUP)).cast("timestamp_ntz").alias("window_start"), "pulocationid"
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))


def running_vendor_revenue(fact_lines_df: DataFrame) -> DataFrame:
    """Totals per vendor: fact lines, revenue, tips and the latest pickup (batch form)."""
    return fact_lines_df.groupBy("vendorid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
        F.max(PICKUP).alias("last_pickup"),
    )
