"""How many trips are under way at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.schema import DROPOFF, PICKUP


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """For each date the greatest number of trips under way at one instant, and the first such instant.

    A trip is under way from its pickup, inclusive, to its drop-off, exclusive. It
    is cut at midnight, so every date has its own starts and ends and is counted
    without the dates before it; trips under way at midnight start the date. Starts
    and ends are summed by instant before they meet in a date's running total, so a
    task gets at most one row for each instant of a date, however many trips there are.
    """
    start, end = F.col(PICKUP), F.col(DROPOFF)
    last = (end - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    dated = trips.filter(end > start).select(start.alias("start"), end.alias("end"), F.explode(F.sequence(start.cast("date"), last)).alias("trip_date"))
    midnight, next_midnight = F.col("trip_date").cast("timestamp_ntz"), F.date_add("trip_date", 1).cast("timestamp_ntz")
    changes = F.array(
        F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.when(F.col("end") < next_midnight, F.col("end")).alias("at"), F.lit(-1).alias("change")),
    )
    instants = dated.select("trip_date", F.inline(changes)).filter(F.col("at").isNotNull()).groupBy("trip_date", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("trip_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = instants.withColumn("trips", F.sum("change").over(so_far))
    peak = running.groupBy("trip_date").agg(F.max("trips").alias("peak_trips"), F.min_by("at", F.struct(-F.col("trips"), "at")).alias("peak_at"))
    return peak.select("trip_date", "peak_trips", "peak_at")
