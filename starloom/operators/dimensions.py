"""Dimension builders: calendar members, vendors and the location stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import calendar_columns
from starloom.functions.keys import datetime_id
from starloom.schema import (
    DATETIME_DIM_SCHEMA,
    DROPOFF,
    PAYMENT_TYPES,
    PICKUP,
    RATE_CODES,
    UNKNOWN,
    VENDOR_NAMES,
    ZONE_ATTRIBUTES,
)
from starloom.session import bounded_broadcast
from starloom.sources.zones import unknown_filled

DATETIME_COLUMNS = [f.name for f in DATETIME_DIM_SCHEMA.fields]


def trip_timestamps(prepared: DataFrame, *extra: str) -> DataFrame:
    """Distinct pickup and drop-off timestamps, as full_datetime (one scan, one shuffle)."""
    return (
        prepared.select(*extra, F.explode(F.array(F.col(PICKUP), F.col(DROPOFF))).alias("full_datetime"))
        .distinct()
    )


def with_calendar(members: DataFrame) -> DataFrame:
    """Add the datetime key and the nine calendar attributes to full_datetime values."""
    ts = F.col("full_datetime")
    return members.withColumns({"datetime_id": datetime_id(ts), **calendar_columns(ts)})


def datetime_dimension(prepared: DataFrame) -> DataFrame:
    """One member per distinct pickup or drop-off timestamp, at full precision."""
    return with_calendar(trip_timestamps(prepared)).select(*DATETIME_COLUMNS)


def vendor_name(vendor_id: F.Column) -> F.Column:
    mapping = F.create_map(*[x for k, v in VENDOR_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, vendor_id.cast("int")), F.lit(UNKNOWN))


def vendor_members(prepared: DataFrame) -> DataFrame:
    """Distinct vendor ids of prepared trips, as vendor_id smallint."""
    return prepared.select(F.col("vendorid").cast("smallint").alias("vendor_id")).distinct()


def vendor_dimension(prepared: DataFrame) -> DataFrame:
    """One row per vendor seen in prepared trips, with its fixed name."""
    return vendor_members(prepared).withColumn("vendor_name", vendor_name(F.col("vendor_id")))


def observed_locations(prepared: DataFrame, *extra: str) -> DataFrame:
    """Distinct location ids used as pickup or drop-off."""
    return (
        prepared.select(*extra, F.explode(F.array("pulocationid", "dolocationid")).alias("location_id"))
        .distinct()
    )


def location_stage(prepared: DataFrame, lookup: DataFrame) -> DataFrame:
    """Observed locations with their attributes from one zone lookup; missing ones 'Unknown'.

    The lookup has one row per zone; it is broadcast after a size check.
    """
    ids = observed_locations(prepared)
    return unknown_filled(ids.join(bounded_broadcast(lookup), "location_id", "left")).select(
        "location_id", *ZONE_ATTRIBUTES
    )


def new_members(stage: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Staged members whose key is not stored yet."""
    return stage.join(stored.select(key), key, "left_anti")


def payment_dimension(spark) -> DataFrame:
    return spark.createDataFrame(PAYMENT_TYPES, "payment_type_id smallint, payment_description string")


def ratecode_dimension(spark) -> DataFrame:
    return spark.createDataFrame(RATE_CODES, "ratecode_id smallint, rate_description string")
