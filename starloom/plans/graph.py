"""Zone importance in the trip flow graph (PageRank over weighted zone links)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.cleaning import fact_lines
from starloom.session import checkpointed

DAMPING = 0.85


def flow_links(prepared: DataFrame) -> DataFrame:
    """(src, dst, p): share of a zone's outgoing fact lines that go to each drop-off zone."""
    edges = fact_lines(prepared).groupBy(F.col("pulocationid").alias("src"), F.col("dolocationid").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    w = Window.partitionBy("src")
    return edges.select("src", "dst", (F.col("w") / F.sum("w").over(w)).alias("p"))


def _step(ranks: DataFrame, links: DataFrame, n: int) -> DataFrame:
    """One PageRank step; reads the previous ranks once, so plans grow linearly.

    Every zone sends rank along its links and a zero-weight copy of its old
    rank to itself (so zones without inflow keep a row); dangling zones send
    their rank to a null target, whose total is spread evenly over all zones.
    The spread is one total over the zone rows (one per zone plus the null row).
    """
    joined = ranks.join(links, ranks.id == links.src, "left")
    sends = F.array(
        F.struct(F.col("dst").alias("target"), (F.col("rank") * F.col("p")).alias("c"), F.lit(None).cast("double").alias("old")),
        F.struct(F.col("id").alias("target"), F.lit(0.0).alias("c"), F.col("rank").alias("old")),
        F.struct(
            F.lit(None).cast(ranks.schema["id"].dataType).alias("target"),
            F.when(F.col("src").isNull(), F.col("rank")).otherwise(F.lit(0.0)).alias("c"),
            F.lit(None).cast("double").alias("old"),
        ),
    )
    flows = joined.select(F.explode(sends).alias("s")).select("s.*")
    per_target = flows.groupBy("target").agg(F.sum("c").alias("inflow"), F.max("old").alias("old"))
    everyone = Window.partitionBy()
    dangling = F.sum(F.when(F.col("target").isNull(), F.col("inflow"))).over(everyone)
    return (
        per_target.withColumn("dm", F.coalesce(dangling, F.lit(0.0)))
        .filter(F.col("target").isNotNull())
        .select(
            F.col("target").alias("id"),
            (F.lit((1 - DAMPING) / n) + F.lit(DAMPING) * (F.col("inflow") + F.col("dm") / n)).alias("rank"),
            "old",
        )
    )


def zone_flow_rank(prepared: DataFrame, tolerance: float = 1e-11, max_iterations: int = 300, checkpoint_every: int = 10) -> DataFrame:
    """PageRank of zones with trips as weighted links from pickup to drop-off zone.

    Dangling zones (no outgoing trips) spread their rank evenly over all
    zones. Links are trip counts per zone pair combined map-side, so the
    iteration runs over the zone graph (bounded by the square of the zone
    count), never over trips. Lineage is cut by a checkpoint every few steps,
    where the L1 change is checked against ``tolerance``; ranks that have not
    settled after ``max_iterations`` are an error.
    """
    links = checkpointed(flow_links(prepared))
    nodes = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").cast("int").alias("location_id"), F.lit(0.0).alias("rank"))
    ranks = checkpointed(nodes.select("id", F.lit(1.0 / n).alias("rank")))
    for i in range(1, max_iterations + 1):
        nxt = _step(ranks, links, n)
        if i % checkpoint_every == 0 or i == max_iterations:
            nxt = checkpointed(nxt)
            delta = nxt.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
            ranks = nxt.drop("old")
            if delta is not None and delta < tolerance:
                break
        else:
            ranks = nxt.drop("old")
    else:
        raise RuntimeError(f"zone ranks still change by more than {tolerance} after {max_iterations} steps")
    return ranks.select(F.col("id").cast("int").alias("location_id"), "rank")
