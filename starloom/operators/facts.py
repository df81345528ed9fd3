"""Surrogate-key resolution, load checks and fact shaping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.conform import one_character, to_decimal, to_smallint
from starloom.functions.keys import TRIP_ID_PERIOD_BASE, datetime_id, trip_id
from starloom.operators.history import current_versions
from starloom.schema import DROPOFF, FACT_COLUMNS, FACT_MEASURE_COLUMNS, FACT_MONEY_COLUMNS, PICKUP
from starloom.session import bounded_broadcast

KEY_COLUMNS = ["pickup_datetime_id", "dropoff_datetime_id", "pickup_location_sk", "dropoff_location_sk"]


def current_location_keys(history: DataFrame) -> DataFrame:
    """(location_id, location_sk) of each location's current version."""
    return current_versions(history).select("location_id", "location_sk")


def with_location_keys(trips: DataFrame, current: DataFrame) -> DataFrame:
    """Add pickup_location_sk and dropoff_location_sk from current versions (null when none).

    The current-version lookup has at most one row per zone; it is broadcast
    after a size check, so the trip side is never shuffled.
    """
    lookup = bounded_broadcast(current.select("location_id", "location_sk"))
    pu = lookup.select(F.col("location_id").alias("pulocationid"), F.col("location_sk").alias("pickup_location_sk"))
    do = lookup.select(F.col("location_id").alias("dolocationid"), F.col("location_sk").alias("dropoff_location_sk"))
    return trips.join(pu, "pulocationid", "left").join(do, "dolocationid", "left")


def map_surrogate_keys(prepared: DataFrame, datetime_dim: DataFrame, history: DataFrame) -> DataFrame:
    """Look up the four dimension keys of each prepared line; an unmatched key stays null."""
    dt = datetime_dim.select("full_datetime", "datetime_id")
    pu_dt = dt.select(F.col("full_datetime").alias(PICKUP), F.col("datetime_id").alias("pickup_datetime_id"))
    do_dt = dt.select(F.col("full_datetime").alias(DROPOFF), F.col("datetime_id").alias("dropoff_datetime_id"))
    keyed = prepared.join(pu_dt, PICKUP, "left").join(do_dt, DROPOFF, "left")
    keyed = with_location_keys(keyed, current_location_keys(history))
    return keyed.select("source_file", "source_row", *KEY_COLUMNS)


def check_keys_resolved(mapped: DataFrame, year: int, month: int) -> DataFrame:
    """One row: the period, null counts of the four keys and whether the load may go on."""
    counts = mapped.agg(
        *[F.count_if(F.col(k).isNull()).alias(n) for k, n in zip(KEY_COLUMNS, NULL_COUNT_NAMES)]
    )
    ok = F.lit(True)
    for n in NULL_COUNT_NAMES:
        ok = ok & (F.col(n) == 0)
    return counts.select(
        F.lit(year).cast("int").alias("year"),
        F.lit(month).cast("int").alias("month"),
        *NULL_COUNT_NAMES,
        ok.alias("ok"),
    )


NULL_COUNT_NAMES = ["null_pickup_datetime", "null_dropoff_datetime", "null_pickup_location", "null_dropoff_location"]


def conform_columns() -> dict[str, Column]:
    """Fact measures converted to their declared types; overflow or non-finite values fail."""
    cols: dict[str, Column] = {
        "payment_type_id": to_smallint(F.col("payment_type"), "payment_type"),
        "vendor_id": to_smallint(F.col("vendorid"), "vendorid"),
        "ratecode_id": to_smallint(F.col("ratecodeid"), "ratecodeid"),
        "passenger_count": to_smallint(F.col("passenger_count"), "passenger_count"),
    }
    for c in FACT_MEASURE_COLUMNS:
        cols[c] = to_decimal(F.col(c), 6, 2, c)
    for c in FACT_MONEY_COLUMNS:
        cols[c] = to_decimal(F.col(c), 8, 2, c)
    cols["is_tipped"] = F.col("is_tipped")
    cols["store_and_fwd_flag"] = one_character(F.col("store_and_fwd_flag"), "store_and_fwd_flag")
    return cols


CONFORMED_COLUMNS = [
    "payment_type_id",
    "vendor_id",
    "ratecode_id",
    "passenger_count",
    *FACT_MEASURE_COLUMNS,
    *FACT_MONEY_COLUMNS,
    "is_tipped",
    "store_and_fwd_flag",
]


def conform_fact_types(lines: DataFrame) -> DataFrame:
    """Fact lines with measures in declared types, keyed by lineage."""
    cols = conform_columns()
    return lines.select("source_file", "source_row", *[cols[c].alias(c) for c in CONFORMED_COLUMNS])


def file_offsets(period_lines: DataFrame) -> DataFrame:
    """Per landed file of a period, the number of lines landed in the period's earlier files.

    Files are ordered by name; a file's size is its largest line number + 1.
    The result has one row per file.
    """
    sizes = period_lines.groupBy("source_file").agg((F.max("source_row") + 1).alias("_size"))
    w = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("source_file", F.coalesce(F.sum("_size").over(w), F.lit(0)).cast("long").alias("file_offset"))


def trip_id_column(year: int, month: int) -> Column:
    ordinal = F.col("file_offset") + F.col("source_row")
    return F.when(
        (ordinal >= 0) & (ordinal < F.lit(TRIP_ID_PERIOD_BASE)), trip_id(F.lit(year), F.lit(month), ordinal)
    ).otherwise(F.raise_error(F.lit("line ordinal of a period does not fit the trip key")))


def shape_facts(
    fact_lines: DataFrame, year: int, month: int, offsets: DataFrame, current: DataFrame
) -> DataFrame:
    """Fact rows of one period: keys, conformed measures, trip_id and load period.

    Calendar keys are computed from the timestamps (the key definition of the
    datetime dimension); load checks verify the members exist before writing.
    """
    keyed = with_location_keys(fact_lines, current).join(bounded_broadcast(offsets), "source_file", "left")
    cols = conform_columns()
    shaped = keyed.select(
        trip_id_column(year, month).alias("trip_id"),
        datetime_id(F.col(PICKUP)).alias("pickup_datetime_id"),
        datetime_id(F.col(DROPOFF)).alias("dropoff_datetime_id"),
        "pickup_location_sk",
        "dropoff_location_sk",
        *[cols[c].alias(c) for c in CONFORMED_COLUMNS],
        F.lit(year).cast("int").alias("load_year"),
        F.lit(month).cast("int").alias("load_month"),
    )
    return shaped.select(*FACT_COLUMNS)


def loaded_members(prepared: DataFrame) -> DataFrame:
    """Prepared lines counted by vendor, zones and whether their payment type is known.

    One pass whose few rows hold all that a load asks about vendors, locations
    and unusable lines.
    """
    bad_payment = F.col("payment_type").isNotNull() & ~F.col("payment_type").between(0, 6)
    return prepared.groupBy("vendorid", "pulocationid", "dolocationid", bad_payment.alias("bad_payment")).agg(F.count(F.lit(1)).alias("lines"))


def load_violations(members: DataFrame, current: DataFrame) -> dict[str, int]:
    """Counts of the conditions that must stop a period's load before any fact write.

    One aggregate over ``loaded_members`` (all rate codes): lines with missing
    vendor or location ids, payment types outside 0-6 and location ids
    without a current version. Values that do not fit their declared types
    stop the fact write itself (see ``conform_columns``).
    """
    lines = lambda broken: F.coalesce(F.sum(F.when(broken, F.col("lines"))), F.lit(0))
    row = with_location_keys(members, current).agg(
        lines(F.col("vendorid").isNull()).alias("null_vendor"),
        lines(F.col("pulocationid").isNull() | F.col("dolocationid").isNull()).alias("null_location_id"),
        lines(F.col("bad_payment")).alias("bad_payment_type"),
        lines(F.col("pickup_location_sk").isNull()).alias("null_pickup_location"),
        lines(F.col("dropoff_location_sk").isNull()).alias("null_dropoff_location"),
    ).first()
    return row.asDict()


def missing_datetime_members(stamps: DataFrame, datetime_dim: DataFrame) -> int:
    """Distinct trip timestamps (``trip_timestamps``) with no calendar member."""
    return stamps.join(datetime_dim.select("full_datetime"), "full_datetime", "left_anti").count()
