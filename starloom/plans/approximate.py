"""Sketch-based estimates and repeatable sampling over fact lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.cleaning import fact_lines
from starloom.schema import DROPOFF, PICKUP
from starloom.session import bounded_broadcast, checkpointed
from starloom.sources.trips import with_period

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.004
# Percentile sketch accuracy: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Hash ranges that a sample's fraction is cut into to find where each stratum's share ends.
SAMPLE_RANGES = 1_000


def approx_distinct_timestamps(prepared: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per period, a sketch estimate of distinct pickup/drop-off timestamps, and the exact line count.

    One pass: each line contributes its two timestamps to a HyperLogLog++
    sketch merged map-side, so a period of any size costs one small sketch per task.
    """
    stamps = with_period(prepared).select("year", "month", F.explode(F.array(PICKUP, DROPOFF)).alias("ts"))
    return stamps.groupBy("year", "month").agg(
        F.approx_count_distinct("ts", rsd).cast("double").alias("distinct_estimate"),
        (F.count(F.lit(1)) / 2).cast("long").alias("prepared_lines"),
    )


def approx_fare_quantiles(prepared: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup zone: exact fact count and sketch estimates of the median and 95th percentile fare."""
    q = F.percentile_approx("fare_amount", [0.5, 0.95], accuracy)
    g = fact_lines(prepared).groupBy("pulocationid").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return g.select("pulocationid", "trips", F.col("q")[0].alias("fare_p50"), F.col("q")[1].alias("fare_p95"))


def approx_top_routes(prepared: DataFrame, top: int = 20) -> DataFrame:
    """The most frequent pickup-to-drop-off zone pairs among fact lines.

    Pair counts are combined map-side, so the counts are exact; the top
    pairs are taken with a distributed top-k (each task keeps its best
    ``top`` pairs, then those are merged), and only the final ``top`` rows
    are ranked.
    """
    pairs = fact_lines(prepared).groupBy("pulocationid", "dolocationid").agg(F.count(F.lit(1)).alias("est_trips"))
    best = pairs.orderBy(F.col("est_trips").desc(), "pulocationid", "dolocationid").limit(top)
    w = Window.orderBy(F.col("est_trips").desc(), "pulocationid", "dolocationid")
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "pulocationid", "dolocationid", F.col("est_trips").cast("long")
    )


def stratified_trip_sample(prepared: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Sample of fact lines that holds the same fraction of every (period, vendor) stratum.

    Of a stratum's n lines those with the smallest seeded hashes of their lineage
    are drawn, n * fraction of them, rounded up or down by a seeded draw, so every
    line has the same chance and the sample does not depend on partitioning.

    Counts of hash ranges tell in which range each stratum's cut-off lies. Only
    lines up to that range are moved, and each range is ranked by itself, so no
    task gathers a stratum.
    """
    stratum = ["year", "month", "vendorid"]
    u = lambda *of: F.xxhash64(F.lit(seed), *of).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    lines = with_period(fact_lines(prepared)).select("source_file", "source_row", *stratum, u("source_file", "source_row").alias("u"))
    # Ranges of equal width up to twice the fraction; the last one holds all larger hashes.
    lines = lines.withColumn("range", F.least(F.floor(F.col("u") * (SAMPLE_RANGES / fraction)), F.lit(2 * SAMPLE_RANGES)))
    ranges = lines.groupBy(*stratum, "range").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*stratum)
    upto = ranges.withColumns({"below": F.sum("n").over(whole.orderBy("range")) - F.col("n"), "size": F.sum("n").over(whole)})
    upto = upto.withColumn("wanted", F.floor(F.col("size") * fraction + u(*stratum)))
    last = upto.filter("below < wanted").groupBy(*stratum).agg(F.max(F.struct("range", (F.col("wanted") - F.col("below")).alias("open"))).alias("last"))
    last = bounded_broadcast(checkpointed(last.select(*[F.col(c).alias(f"of_{c}") for c in stratum], "last.*").withColumnRenamed("range", "last_range")))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in stratum]
    drawn = lines.join(last, [*same, F.col("range") <= F.col("last_range")])
    place = F.row_number().over(Window.partitionBy(*stratum, "range").orderBy("u", "source_file", "source_row"))
    drawn = drawn.withColumn("place", place).filter((F.col("range") < F.col("last_range")) | (F.col("place") <= F.col("open")))
    return drawn.select("source_file", "source_row", *stratum)
