"""Deterministic surrogate keys.

Keys are pure functions of natural values, so a retried or resumed load
produces the same keys without a global sort or a sequence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"

# Location version keys: location_id * LOCATION_SK_BASE + version ordinal (1-based).
LOCATION_SK_BASE = 1_000_000

# Trip keys: period code (yyyymm) * TRIP_ID_PERIOD_BASE + line ordinal within the period.
TRIP_ID_PERIOD_BASE = 10**12


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from start to end (microsecond precision) as a decimal."""
    return (end - start).cast("decimal(18,6)")


def datetime_id(ts: Column) -> Column:
    """Microseconds since zone-less 1970-01-01: unique per timestamp, stable across runs."""
    since_epoch = seconds_between(F.lit(EPOCH).cast("timestamp_ntz"), ts)
    return (since_epoch * F.lit(1_000_000)).cast("long")


def full_datetime(datetime_id_: Column) -> Column:
    """The timestamp that a calendar key stands for."""
    return F.lit(EPOCH).cast("timestamp_ntz") + F.expr("INTERVAL '0.000001' SECOND") * datetime_id_


def location_sk(location_id: Column, ordinal: Column) -> Column:
    """Key of the ordinal-th version (1-based) of a location."""
    return location_id.cast("long") * F.lit(LOCATION_SK_BASE) + ordinal.cast("long")


def trip_id(year: Column, month: Column, line_ordinal: Column) -> Column:
    """Key of a fact line: its period and its ordinal among the period's landed lines."""
    period = year.cast("long") * 100 + month.cast("long")
    return period * F.lit(TRIP_ID_PERIOD_BASE) + line_ordinal.cast("long")
