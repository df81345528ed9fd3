"""Data-quality and reconciliation reports over landed lines and the star.

All are single-pass aggregations with map-side partial aggregation; none
gathers a group's rows in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.periods import period_start_col
from starloom.operators.cleaning import fact_lines, raw_speed, rejection_reason
from starloom.schema import DOUBLE_TRIP_COLUMNS, PICKUP, TRIP_COLUMNS
from starloom.sources.trips import with_period

NOT_CLEAN = ["distance_not_positive", "dropoff_not_after_pickup"]


def stage_funnel_by_period(lines: DataFrame) -> DataFrame:
    """Per period: raw, clean, prepared and fact line counts, in one pass."""
    r = F.col("reason")
    dated = with_period(lines).withColumn("reason", rejection_reason())
    return dated.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(r.isNull() | ~r.isin(*NOT_CLEAN)).alias("clean_lines"),
        F.count_if(r.isNull() | (r == "ratecode_not_1_to_6")).alias("prepared_lines"),
        F.count_if(r.isNull()).alias("fact_lines"),
    )


def late_trip_report(lines: DataFrame) -> DataFrame:
    """Per period: lines whose pickup falls before or after the period's calendar month."""
    dated = with_period(lines)
    start = period_start_col(F.col("year"), F.col("month"))
    end = start + F.expr("INTERVAL 1 MONTH")
    pu = F.col(PICKUP)
    return dated.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(pu < start).alias("before_period"),
        F.count_if(pu >= end).alias("after_period"),
    )


def duplicate_trip_report(lines: DataFrame) -> DataFrame:
    """Groups of two or more lines equal in every trip column (null equals null).

    Lines are first counted by a hash of their trip columns, and only those whose
    hash occurs again are grouped by the columns themselves. Count and minimum are
    combined map-side, so a group holding a large share of all lines costs one
    partial row per task.
    """
    hashed = lines.withColumn("_hash", F.xxhash64(*TRIP_COLUMNS))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n >= 2").select("_hash")
    g = hashed.join(again, "_hash", "left_semi").groupBy(*TRIP_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("source_file", "source_row")).alias("first")
    )
    return g.filter(F.col("copies") >= 2).select(
        F.col("first.source_file").alias("first_source_file"),
        F.col("first.source_row").alias("first_source_row"),
        "copies",
    )


def column_quality_profile(lines: DataFrame) -> DataFrame:
    """Per period and trip column: line count and missing values (NaN counts as missing)."""
    dated = with_period(lines)

    def missing(c: str):
        cond = F.col(c).isNull()
        if c in DOUBLE_TRIP_COLUMNS:
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond).alias(c)

    wide = dated.groupBy("year", "month").agg(F.count(F.lit(1)).alias("line_count"), *[missing(c) for c in TRIP_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in TRIP_COLUMNS)
    return wide.select(
        "year",
        "month",
        "line_count",
        F.expr(f"stack({len(TRIP_COLUMNS)}, {pairs}) as (column_name, null_count)"),
    ).select("year", "month", "column_name", "line_count", F.col("null_count").cast("long"))


def speed_clamp_report(prepared: DataFrame) -> DataFrame:
    """Per period: fact lines, lines whose raw speed exceeded the 120 mph cap, and the top raw speed."""
    facts = with_period(fact_lines(prepared)).withColumn("_raw", raw_speed())
    return facts.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("fact_trips"),
        F.count_if(F.col("_raw") > 120).alias("capped_trips"),
        F.max("_raw").alias("max_raw_speed"),
    )


def unknown_zone_trips(prepared: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per period, location ids used by prepared lines but absent from that period's lookup.

    ``lookups`` holds (year, month, location_id) of every zone each period's
    lookup lists.
    """
    dated = with_period(prepared)
    pu = dated.groupBy("year", "month", F.col("pulocationid").alias("location_id")).agg(F.count(F.lit(1)).alias("pickup_trips"))
    do = dated.groupBy("year", "month", F.col("dolocationid").alias("location_id")).agg(F.count(F.lit(1)).alias("dropoff_trips"))
    used = pu.join(do, ["year", "month", "location_id"], "full")
    return used.join(lookups, ["year", "month", "location_id"], "left_anti").select(
        "year",
        "month",
        "location_id",
        F.coalesce("pickup_trips", F.lit(0)).alias("pickup_trips"),
        F.coalesce("dropoff_trips", F.lit(0)).alias("dropoff_trips"),
    )


def _row(table: str, name: str, violations) -> DataFrame:
    return violations.select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), F.col("v").cast("long").alias("violations"))


def _key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows sharing a key value with another row, plus rows with a null key part."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(any_null.cast("int")).alias("has_null"))
    return g.agg(F.coalesce(F.sum(F.when((F.col("n") > 1) | (F.col("has_null") == 1), F.col("n"))), F.lit(0)).alias("v"))


def _nulls(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).alias("v"))


# Fact foreign keys: (constraint name, fact column, parent table attribute, parent key).
FOREIGN_KEYS = [
    ("fk_pickup_datetime_id", "pickup_datetime_id", "datetime_dim", "datetime_id"),
    ("fk_dropoff_datetime_id", "dropoff_datetime_id", "datetime_dim", "datetime_id"),
    ("fk_pickup_location_sk", "pickup_location_sk", "location_dim", "location_sk"),
    ("fk_dropoff_location_sk", "dropoff_location_sk", "location_dim", "location_sk"),
    ("fk_payment_type_id", "payment_type_id", "payment_dim", "payment_type_id"),
    ("fk_vendor_id", "vendor_id", "vendor_dim", "vendor_id"),
    ("fk_ratecode_id", "ratecode_id", "ratecode_dim", "ratecode_id"),
]


def foreign_key_violations(star) -> DataFrame:
    """Fact rows whose non-null key has no parent, for every foreign key.

    Facts are counted by their distinct keys first: once by all keys with few values
    together, once by timestamp keys. Only these counts are compared with the parent
    tables, each of which is read once, however many fact columns reference it.
    """
    calendar = [i for i, key in enumerate(FOREIGN_KEYS) if key[2] == "datetime_dim"]
    others = [i for i in range(len(FOREIGN_KEYS)) if i not in calendar]
    keys = lambda numbers: F.explode(F.array(*[F.struct(F.lit(i).alias("fk"), F.col(FOREIGN_KEYS[i][1]).cast("long").alias("key")) for i in numbers]))
    combined = star.facts.groupBy(*[FOREIGN_KEYS[i][1] for i in others]).agg(F.count(F.lit(1)).alias("n"))
    counted = star.facts.select(keys(calendar).alias("k"), F.lit(1).cast("long").alias("n")).unionByName(combined.select(keys(others).alias("k"), "n"))
    used = counted.select("k.*", "n").filter(F.col("key").isNotNull()).groupBy("fk", "key").agg(F.sum("n").alias("n"))
    # Parents are numbered by the first constraint that references them.
    tables = [table for _, _, table, _ in FOREIGN_KEYS]
    parent = F.element_at(F.array(*[F.lit(tables.index(t)) for t in tables]), F.col("fk") + 1)
    parents = reduce(
        DataFrame.unionByName,
        [
            getattr(star, table).select(F.lit(tables.index(table)).alias("parent"), F.col(pk).cast("long").alias("key"))
            for table, pk in {table: pk for _, _, table, pk in FOREIGN_KEYS}.items()
        ],
    )
    orphans = used.withColumn("parent", parent).join(parents, ["parent", "key"], "left_anti").groupBy("fk").agg(F.sum("n").alias("v"))
    names = star.facts.sparkSession.createDataFrame([(i, key[0]) for i, key in enumerate(FOREIGN_KEYS)], "fk int, constraint_name string")
    return names.join(orphans, "fk", "left").select(
        F.lit("trips_fact").alias("table_name"), "constraint_name", F.coalesce("v", F.lit(0)).cast("long").alias("violations")
    )


def check_constraints(star) -> DataFrame:
    """One row per declared constraint of the star schema with its violation count."""
    f = star.facts
    rows = [
        _row("vendor_dim", "pk", _key_violations(star.vendor_dim, ["vendor_id"])),
        _row("payment_dim", "pk", _key_violations(star.payment_dim, ["payment_type_id"])),
        _row("ratecode_dim", "pk", _key_violations(star.ratecode_dim, ["ratecode_id"])),
        _row("location_dim", "pk", _key_violations(star.location_dim, ["location_sk"])),
        _row("datetime_dim", "pk", _key_violations(star.datetime_dim, ["datetime_id"])),
        _row("trips_fact", "pk", _key_violations(f, ["trip_id"])),
        _row("etl_metadata", "pk", _key_violations(star.ledger, ["year", "month"])),
        _row(
            "datetime_dim",
            "unique_full_datetime",
            star.datetime_dim.filter(F.col("full_datetime").isNotNull())
            .groupBy("full_datetime")
            .count()
            .agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).alias("v")),
        ),
        _row("location_dim", "not_null_location_id", _nulls(star.location_dim, "location_id")),
        _row("location_dim", "not_null_valid_from", _nulls(star.location_dim, "valid_from")),
        _row("etl_metadata", "not_null_loaded_at", _nulls(star.ledger, "loaded_at")),
    ]
    return reduce(DataFrame.unionByName, rows).unionByName(foreign_key_violations(star))
