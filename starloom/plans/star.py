"""The star schema as DataFrames: read from a warehouse, or derived in one plan.

``derive_star`` computes, without writing anything, exactly the tables an
incremental load of every pending period would leave behind: the same
facts, keys, calendar and vendor members and location versions. The
per-period Type 2 updates become a window over each location's stages in
load order, so the whole history is one shuffle of the (small) stage table
instead of one read-modify-append per period.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.keys import TRIP_ID_PERIOD_BASE, datetime_id, location_sk, trip_id
from starloom.functions.periods import in_period, load_time_col
from starloom.operators.cleaning import fact_lines, prepare_trips
from starloom.operators.dimensions import datetime_dimension, payment_dimension, ratecode_dimension, vendor_name
from starloom.operators.facts import CONFORMED_COLUMNS, conform_columns
from starloom.operators.history import history_from_stages, versions_from_stages
from starloom.plans.warehouse import Warehouse
from starloom.schema import DROPOFF, FACT_COLUMNS, LEDGER_SCHEMA, PICKUP, ZONE_ATTRIBUTES
from starloom.session import bounded_broadcast, checkpointed
from starloom.sources.trips import with_period
from starloom.sources.zones import clean_zone_lines, publication_for_periods, unknown_filled, used_publications


@dataclass
class Star:
    facts: DataFrame
    datetime_dim: DataFrame
    location_dim: DataFrame
    vendor_dim: DataFrame
    payment_dim: DataFrame
    ratecode_dim: DataFrame
    ledger: DataFrame

    @classmethod
    def from_warehouse(cls, wh: Warehouse) -> "Star":
        return cls(
            facts=wh.facts(),
            datetime_dim=wh.table("datetime_dim"),
            location_dim=wh.location_dim(),
            vendor_dim=wh.table("vendor_dim"),
            payment_dim=wh.table("payment_dim"),
            ratecode_dim=wh.table("ratecode_dim"),
            ledger=wh.ledger(),
        )


def landed_files(lines: DataFrame) -> DataFrame:
    """One row per landed file: its period and size (largest line number + 1).

    Reads only the two lineage columns; the result is bounded by the number
    of files and is materialised once, since both the pending periods and
    the per-file line offsets come from it.
    """
    sizes = lines.groupBy("source_file").agg((F.max("source_row") + 1).alias("size"))
    return checkpointed(with_period(sizes))


def pending_period_rows(files: DataFrame, ledger: DataFrame) -> list[tuple[int, int]]:
    """Periods with landed files and no ledger row, oldest first.

    A period is a calendar month, so this list is bounded by the calendar
    (twelve entries a year) and is safe to hold on the driver.
    """
    periods = files.select("year", "month").distinct()
    pending = periods.join(F.broadcast(ledger.select("year", "month").distinct()), ["year", "month"], "left_anti")
    return [(r["year"], r["month"]) for r in pending.orderBy("year", "month").collect()]


def pending_lines(spark: SparkSession, lines: DataFrame, ledger: DataFrame, files: DataFrame | None = None):
    """Landed lines of periods absent from the ledger, with (year, month); those periods; and the landed files.

    The period test is a substring test on source_file, which reaches the
    Parquet scan as a pushed-down filter.
    """
    files = files if files is not None else landed_files(lines)
    rows = pending_period_rows(files, ledger)
    keep = reduce(lambda a, b: a | b, [in_period(F.col("source_file"), y, m) for y, m in rows], F.lit(False))
    periods = spark.createDataFrame(rows, "year int, month int")
    return with_period(lines.filter(keep)), periods, files


def guarded(prepared: DataFrame) -> DataFrame:
    """Stop the job on lines no load may accept: missing vendor or zone ids, payment type outside 0-6."""
    bad_payment = F.col("payment_type").isNotNull() & ~F.col("payment_type").between(0, 6)
    return prepared.withColumns(
        {
            "payment_type": F.when(bad_payment, F.raise_error(F.lit("payment type outside 0-6"))).otherwise(
                F.col("payment_type")
            ),
            "vendorid": F.when(F.col("vendorid").isNull(), F.raise_error(F.lit("missing vendor id"))).otherwise(
                F.col("vendorid")
            ),
        }
    )


def observed_members(prepared: DataFrame) -> DataFrame:
    """Distinct (year, month, kind, id): location ids used as pickup or drop-off (kind 0)
    and vendor ids (kind 1) of each period, in one pass and one shuffle of distinct values.

    Bounded by periods x (zones + vendors); materialised once, it feeds both
    the location stage and the vendor dimension. Lines that would stop a load
    (no vendor, no location id, payment type outside 0-6) stop it here too.
    """
    known_payment = F.col("payment_type").isNull() | F.col("payment_type").between(0, 6)
    loadable = F.col("vendorid").isNotNull() & F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull() & known_payment
    vendor = F.when(loadable, F.col("vendorid").cast("int")).otherwise(
        F.raise_error(F.lit("a line without vendor or location id, or with an unknown payment type, cannot be loaded")).cast("int")
    )
    kinds = F.array(
        F.struct(F.lit(0).alias("kind"), F.col("pulocationid").cast("int").alias("id")),
        F.struct(F.lit(0).alias("kind"), F.col("dolocationid").cast("int").alias("id")),
        F.struct(F.lit(1).alias("kind"), vendor.alias("id")),
    )
    return checkpointed(prepared.select("year", "month", F.explode(kinds).alias("m")).select("year", "month", "m.*").distinct())


def location_stages(members: DataFrame, periods: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per pending period, each observed location with attributes from that period's lookup."""
    observed = members.filter(F.col("kind") == 0).select("year", "month", F.col("id").alias("location_id"))
    pubs = publication_for_periods(periods, snapshots)
    zones = bounded_broadcast(clean_zone_lines(used_publications(snapshots, pubs)))
    staged = (
        # One row per pending period (bounded by the calendar).
        observed.join(F.broadcast(pubs), ["year", "month"], "left")
        .join(zones, ["published_on", "location_id"], "left")
        .transform(unknown_filled)
    )
    return staged.select(
        "year",
        "month",
        F.col("location_id").cast("int").alias("location_id"),
        *ZONE_ATTRIBUTES,
        load_time_col(F.col("year"), F.col("month")).alias("valid_from"),
    )


def period_file_offsets(files: DataFrame) -> DataFrame:
    """Per landed file, the lines landed in earlier files (by name) of the same period."""
    w = Window.partitionBy("year", "month").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("source_file", F.coalesce(F.sum("size").over(w), F.lit(0)).cast("long").alias("file_offset"))


def fact_trip_id(year: Column, month: Column) -> Column:
    ordinal = F.col("file_offset") + F.col("source_row")
    return F.when((ordinal >= 0) & (ordinal < F.lit(TRIP_ID_PERIOD_BASE)), trip_id(year, month, ordinal)).otherwise(
        F.raise_error(F.lit("line ordinal of a period does not fit the trip key"))
    )


def derive_star(spark: SparkSession, lines: DataFrame, snapshots: DataFrame, ledger: DataFrame) -> Star:
    """The star an incremental load of every pending period would produce, as lazy DataFrames."""
    dated, periods, files = pending_lines(spark, lines, ledger)
    prepared = guarded(prepare_trips(dated))

    # One distinct pass over the trips gives the zones and vendors of each
    # period; the stage and history are small windows over that table.
    members = observed_members(prepared)
    staged = checkpointed(history_from_stages(location_stages(members, periods, snapshots), "valid_from"))
    location_dim = versions_from_stages(staged, "valid_from")
    keys = bounded_broadcast(
        staged.select("year", "month", "location_id", location_sk(F.col("location_id"), F.col("version")).alias("sk"))
    )
    pu = keys.select("year", "month", F.col("location_id").alias("pulocationid"), F.col("sk").alias("pickup_location_sk"))
    do = keys.select("year", "month", F.col("location_id").alias("dolocationid"), F.col("sk").alias("dropoff_location_sk"))

    # One row per landed file: materialised once, then shipped to every task.
    offsets = bounded_broadcast(period_file_offsets(files))
    cols = conform_columns()
    facts = (
        fact_lines(prepared)
        .join(offsets, "source_file", "left")
        .join(pu, ["year", "month", "pulocationid"], "left")
        .join(do, ["year", "month", "dolocationid"], "left")
        .select(
            fact_trip_id(F.col("year"), F.col("month")).alias("trip_id"),
            datetime_id(F.col(PICKUP)).alias("pickup_datetime_id"),
            datetime_id(F.col(DROPOFF)).alias("dropoff_datetime_id"),
            "pickup_location_sk",
            "dropoff_location_sk",
            *[cols[c].alias(c) for c in CONFORMED_COLUMNS],
            F.col("year").cast("int").alias("load_year"),
            F.col("month").cast("int").alias("load_month"),
        )
        .select(*FACT_COLUMNS)
    )
    loaded = periods.select("year", "month", load_time_col(F.col("year"), F.col("month")).alias("loaded_at"))
    full_ledger = ledger.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields]).unionByName(loaded)
    return Star(
        facts=facts,
        datetime_dim=datetime_dimension(prepared),
        location_dim=location_dim,
        vendor_dim=members.filter(F.col("kind") == 1)
        .select(F.col("id").cast("smallint").alias("vendor_id"))
        .distinct()
        .withColumn("vendor_name", vendor_name(F.col("vendor_id"))),
        payment_dim=payment_dimension(spark),
        ratecode_dim=ratecode_dimension(spark),
        ledger=full_ledger,
    )
