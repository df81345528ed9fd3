"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import bounded_broadcast


def _poisson_steps(mean: Column) -> Column:
    """Cumulative Poisson probabilities P(X <= 0), P(X <= 1), ... up to where the rest is below 1e-12."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(mean) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"), F.concat(acc["steps"], F.array(F.element_at(acc["steps"], -1) + F.exp(log_p))).alias("steps"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["steps"])).otherwise(F.array(F.lit(2.0)))


def dampened_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """Target weights (source, weight) that grow as a power of each source's row count.

    Power 1 keeps the sources' own shares, 0 makes all sources equal.
    """
    return docs.groupBy("source").count().select("source", F.pow(F.col("count"), F.lit(power)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, rows: int | None = None, seed: int = 17) -> DataFrame:
    """Repeat each document a Poisson number of times so that sources reach their target weights.

    ``weights`` has a row (source, weight) for each source; weights need not sum
    to 1. A source's mean repetition rate is its share of ``rows`` (default: as
    many as documents) over its document count. A hash of seed, doc_id and text
    is each document's uniform draw, and the number of copies is where that draw
    falls among the Poisson probabilities, so a rerun after a lost task gives
    the same mixture. Rows come out in a global random order.

    Result: the input's columns and ``copy`` (from 1; an input column of that
    name is replaced). Sources without a weight, or with none above 0, are left
    out; a null source is a source of its own. Repeated rows draw the same
    number. Empty tables give an empty result.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("docs"))
    goal = F.lit(rows).cast("double") if rows is not None else F.col("all_docs")
    known = sizes.join(weights.select(F.col("source").alias("weighted"), "weight"), F.col("source").eqNullSafe(F.col("weighted"))).filter("weight > 0")
    totals = known.agg(F.sum("weight").alias("all_weight")).crossJoin(sizes.agg(F.sum("docs").cast("double").alias("all_docs")))
    rates = known.crossJoin(totals).select(
        F.col("source").alias("rated"), _poisson_steps(F.col("weight") / F.col("all_weight") * goal / F.col("docs")).alias("steps")
    )
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 11) * F.lit(2.0**-53)
    kept = [c for c in docs.columns if c != "copy"]
    repeated = (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), draw.alias("draw"))
        .join(bounded_broadcast(rates), F.col("row.source").eqNullSafe(F.col("rated")))
        .withColumn("copies", F.size(F.filter("steps", lambda p: p <= F.col("draw"))))
        .filter("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    )
    order = F.xxhash64(F.lit(seed + 1), F.col("row.doc_id"), F.col("copy"), F.col("draw"))
    shuffled = repeated.withColumn("place", order).repartition("place").sortWithinPartitions("place")
    return shuffled.select(*[F.col("row").getField(c).alias(c) for c in kept], "copy")
