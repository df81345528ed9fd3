"""Load audit: what each loaded period added to the star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dimensions import trip_timestamps
from starloom.plans.star import Star
from starloom.schema import MONEY_SUM_TYPE


def _first_period(members: DataFrame, key: str) -> DataFrame:
    """Per period, how many members of ``key`` it is the first to use (periods ordered as yyyymm)."""
    first = members.groupBy(key).agg(F.min(F.col("year") * 100 + F.col("month")).alias("p"))
    return first.groupBy(
        (F.col("p") / 100).cast("int").alias("year"), (F.col("p") % 100).cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("n"))


def period_load_summary(prepared_pending: DataFrame, star: Star) -> DataFrame:
    """Per loaded period: facts and revenue, and the calendar members, vendors and
    location versions that period added.

    ``prepared_pending`` are the prepared lines of the loaded periods with
    (year, month). Members are counted where first used, so the columns add
    up to the dimension sizes; versions are attributed by their load time.
    """
    facts = star.facts.groupBy(F.col("load_year").alias("year"), F.col("load_month").alias("month")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM_TYPE).alias("revenue")
    )
    stamps = _first_period(trip_timestamps(prepared_pending, "year", "month"), "full_datetime")
    vendors = _first_period(prepared_pending.select("year", "month", "vendorid"), "vendorid")
    opened_in = star.location_dim.select(F.add_months(F.col("valid_from"), -1).alias("p"))
    versions = opened_in.groupBy(F.year("p").alias("year"), F.month("p").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    periods = prepared_pending.select("year", "month").distinct()
    out = (
        periods.join(facts, ["year", "month"], "left")
        .join(stamps.withColumnRenamed("n", "new_datetimes"), ["year", "month"], "left")
        .join(vendors.withColumnRenamed("n", "new_vendors"), ["year", "month"], "left")
        .join(versions.withColumnRenamed("n", "location_versions_opened"), ["year", "month"], "left")
    )
    return out.select(
        "year",
        "month",
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        F.coalesce("revenue", F.lit(0).cast(MONEY_SUM_TYPE)).alias("revenue"),
        F.coalesce("new_datetimes", F.lit(0)).alias("new_datetimes"),
        F.coalesce("new_vendors", F.lit(0)).alias("new_vendors"),
        F.coalesce("location_versions_opened", F.lit(0)).alias("location_versions_opened"),
    )
