"""The star joined into one wide table for analysts and reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import calendar_columns
from starloom.functions.keys import full_datetime
from starloom.plans.star import Star
from starloom.schema import FACT_MEASURE_COLUMNS, FACT_MONEY_COLUMNS, ZONE_ATTRIBUTES
from starloom.session import bounded_broadcast


def trip_wide_table(star: Star) -> DataFrame:
    """One row per fact with the attributes of all its dimensions.

    A calendar key is its member's timestamp, so calendar columns are computed from
    the key and the calendar, which grows with the trips, is not joined. The other
    dimensions are small and shipped to every task, so facts are never shuffled.
    Locations are those of the version that the fact points to. Facts without a
    payment type stay.
    """
    pickup, dropoff = full_datetime(F.col("pickup_datetime_id")), full_datetime(F.col("dropoff_datetime_id"))
    calendar = calendar_columns(F.col("pickup_datetime"))
    wide = star.facts.withColumns({"pickup_datetime": pickup, "dropoff_datetime": dropoff})
    locations = bounded_broadcast(star.location_dim.select("location_sk", "location_id", *ZONE_ATTRIBUTES))
    for role in ("pickup", "dropoff"):
        wide = wide.join(locations.select(*[F.col(c).alias(f"{role}_{c}") for c in locations.columns]), f"{role}_location_sk", "left")
    for dimension, key in ((star.vendor_dim, "vendor_id"), (star.payment_dim, "payment_type_id"), (star.ratecode_dim, "ratecode_id")):
        wide = wide.join(bounded_broadcast(dimension), key, "left")
    place = lambda role: [f"{role}_location_id", *[f"{role}_{a}" for a in ZONE_ATTRIBUTES]]
    return wide.select(
        "trip_id", "load_year", "load_month", "vendor_id", "vendor_name", "pickup_datetime", "dropoff_datetime",
        *[calendar[c].alias(f"pickup_{c}") for c in ("hour", "weekday_name", "is_weekend", "time_of_day")],
        *place("pickup"), *place("dropoff"),
        "ratecode_id", "rate_description", "payment_type_id", "payment_description", "passenger_count",
        *FACT_MEASURE_COLUMNS, *FACT_MONEY_COLUMNS, "is_tipped", "store_and_fwd_flag",
    )
