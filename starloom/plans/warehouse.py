"""A path-based star-schema warehouse that outlives the session.

Each table is a Parquet folder under one root; the fact table is
partitioned by load period. Tables are append-only except the fact
partitions, which a load replaces whole, so every step of a load is safe to
repeat. The location dimension is stored as append-only versions; closing
dates and the current flag are derived on read (a version closes when the
next one opens).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dimensions import payment_dimension, ratecode_dimension
from starloom.operators.history import explicit_history
from starloom.schema import (
    DATETIME_DIM_SCHEMA,
    FACT_SCHEMA,
    LEDGER_SCHEMA,
    LOCATION_VERSION_SCHEMA,
    PAYMENT_DIM_SCHEMA,
    RATECODE_DIM_SCHEMA,
    REJECTED_SCHEMA,
    VENDOR_DIM_SCHEMA,
)

TABLE_SCHEMAS = {
    "vendor_dim": VENDOR_DIM_SCHEMA,
    "payment_dim": PAYMENT_DIM_SCHEMA,
    "ratecode_dim": RATECODE_DIM_SCHEMA,
    "datetime_dim": DATETIME_DIM_SCHEMA,
    "location_versions": LOCATION_VERSION_SCHEMA,
    "etl_metadata": LEDGER_SCHEMA,
}
FACT_TABLE, REJECTED_TABLE = "trips_fact", "trips_rejected"
# Tables that are partitioned by load period and replaced with it.
PERIOD_SCHEMAS = {FACT_TABLE: FACT_SCHEMA, REJECTED_TABLE: REJECTED_SCHEMA}
PERIOD = ["load_year", "load_month"]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    # ---- set-up -------------------------------------------------------
    def exists(self) -> bool:
        return path_exists(self.spark, self.path("etl_metadata"))

    def setup(self, ledger: DataFrame | None = None, history: DataFrame | None = None) -> "Warehouse":
        """Create any missing table empty and seed the static dimensions; never erases data.

        ``ledger`` and ``history`` are rows that earlier loads left elsewhere; they
        are added. Only keys, attributes and opening times of location versions are
        stored, so a faulty history reads back repaired (``explicit_history``).
        """
        for name, schema in TABLE_SCHEMAS.items():
            if not path_exists(self.spark, self.path(name)):
                self.spark.createDataFrame([], schema).write.mode("append").parquet(self.path(name))
        for name, schema in PERIOD_SCHEMAS.items():
            if not path_exists(self.spark, self.path(name)):
                self.spark.createDataFrame([], schema).write.mode("append").partitionBy(*PERIOD).parquet(self.path(name))
        self._seed(payment_dimension(self.spark), "payment_dim", "payment_type_id")
        self._seed(ratecode_dimension(self.spark), "ratecode_dim", "ratecode_id")
        if ledger is not None:
            self.append("etl_metadata", ledger.select(*[f.name for f in LEDGER_SCHEMA.fields]))
        if history is not None:
            self.append("location_versions", history)
        return self

    def _seed(self, rows: DataFrame, table: str, key: str) -> None:
        new = rows.join(self.table(table).select(key), key, "left_anti")
        if new.limit(1).count():
            self.append(table, new)

    # ---- reads --------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        schema = PERIOD_SCHEMAS.get(name) or TABLE_SCHEMAS[name]
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(self.path(name))

    def facts(self) -> DataFrame:
        return self.table(FACT_TABLE)

    def rejected(self) -> DataFrame:
        """Landed lines of loaded periods that gave no fact, with the first rule each breaks."""
        return self.table(REJECTED_TABLE)

    def location_dim(self, known_at: dt.datetime | None = None) -> DataFrame:
        """The location history, or what it was after the load at ``known_at``."""
        versions = self.table("location_versions")
        return explicit_history(versions if known_at is None else versions.filter(F.col("valid_from") <= F.lit(known_at).cast("timestamp_ntz")))

    def ledger(self) -> DataFrame:
        return self.table("etl_metadata")

    # ---- writes -------------------------------------------------------
    def append(self, table: str, rows: DataFrame, sort_by: str | None = None) -> None:
        schema = TABLE_SCHEMAS[table]
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if sort_by:
            out = out.sortWithinPartitions(sort_by)
        out.write.mode("append").parquet(self.path(table))

    def write_fact_partition(self, facts: DataFrame, year: int, month: int) -> None:
        self.write_period(FACT_TABLE, facts, year, month)

    def write_period(self, table: str, rows: DataFrame, year: int, month: int) -> None:
        """Replace the period's partition of a table whole; other partitions are untouched.

        Spark writes the new rows beside the old ones and switches when all are
        written, so a write that fails leaves the partition as it was.
        """
        period = dict(zip(PERIOD, (year, month)))
        rows = rows.select(
            *[(F.lit(period[f.name]).cast(f.dataType) if f.name in period else F.col(f.name)).alias(f.name) for f in PERIOD_SCHEMAS[table].fields]
        )
        if rows.isEmpty():  # a dynamic overwrite without rows would replace nothing
            rows.drop(*period).write.mode("overwrite").parquet(f"{self.path(table)}/load_year={year}/load_month={month}")
        else:
            replace = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            replace.partitionBy(*period).parquet(self.path(table))

    # ---- ledger -------------------------------------------------------
    def month_already_loaded(self, year: int, month: int) -> bool:
        hit = self.ledger().filter((F.col("year") == year) & (F.col("month") == month)).limit(1).count()
        return hit > 0

    def mark_month_loaded(self, year: int, month: int, loaded_at: dt.datetime) -> None:
        """Append (year, month, loaded_at) unless the period is already recorded."""
        if not self.month_already_loaded(year, month):
            row = self.spark.createDataFrame([(year, month, loaded_at)], LEDGER_SCHEMA)
            self.append("etl_metadata", row)
