"""Copy star tables into an external relational warehouse and read keys back.

Writes use Spark's JDBC sink in batches (one transaction per partition
batch); reads of dimension keys are partitioned on the key range so they do
not pass through one connection. Connection details come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.star import Star

# Rows per JDBC batch insert.
BATCH_SIZE = 30_000

STAR_TABLES = ["vendor_dim", "payment_dim", "ratecode_dim", "datetime_dim", "location_dim", "trips_fact", "etl_metadata"]


def _tables(star: Star) -> dict[str, DataFrame]:
    return {
        "vendor_dim": star.vendor_dim,
        "payment_dim": star.payment_dim,
        "ratecode_dim": star.ratecode_dim,
        "datetime_dim": star.datetime_dim,
        "location_dim": star.location_dim,
        "trips_fact": star.facts,
        "etl_metadata": star.ledger,
    }


def export_star(star: Star, url: str, properties: dict[str, str], mode: str = "append", batch_size: int = BATCH_SIZE) -> None:
    """Write every star table to the database at ``url``, dimensions before facts."""
    for name, df in _tables(star).items():
        df.write.option("batchsize", batch_size).jdbc(url, name, mode=mode, properties=properties)


def read_dimension_keys(
    spark: SparkSession, url: str, properties: dict[str, str], table: str, key: str, lower: int, upper: int, partitions: int
) -> DataFrame:
    """Read one dimension's key column back, split into key ranges read in parallel."""
    return (
        spark.read.option("preferTimestampNTZ", True)
        .jdbc(url, table, column=key, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=properties)
        .select(key)
    )
