"""Type 2 location history: classification, versioning and history checks.

A history is a DataFrame of versions (location_sk, location_id, borough,
zone, service_zone, valid_from, valid_to, is_current). Versions of one
location form a short sequence, so per-location windows stay small however
many trips reference the location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import LOCATION_SK_BASE, location_sk
from starloom.schema import LOCATION_DIM_COLUMNS, ZONE_ATTRIBUTES


def same_attributes(left: str, right: str) -> Column:
    """Exact, null-safe equality of all three zone attributes between two column prefixes."""
    cond = F.lit(True)
    for a in ZONE_ATTRIBUTES:
        cond = cond & F.col(f"{left}{a}").eqNullSafe(F.col(f"{right}{a}"))
    return cond


def current_versions(history: DataFrame) -> DataFrame:
    """The current version of each location: open (null valid_to); ties go to the
    latest valid_from, then the largest location_sk.

    A grouped max over a struct, so it aggregates map-side with no sort.
    """
    best = F.max(F.struct("valid_from", "location_sk", *ZONE_ATTRIBUTES)).alias("v")
    return (
        history.filter(F.col("valid_to").isNull())
        .groupBy("location_id")
        .agg(best)
        .select("location_id", "v.location_sk", *[F.col(f"v.{a}").alias(a) for a in ZONE_ATTRIBUTES])
    )


def current_locations(history: DataFrame) -> DataFrame:
    """(location_sk, location_id) of every version flagged current, as stored."""
    return history.filter(F.col("is_current") == F.lit(True)).select("location_sk", "location_id")


def scd2_classify(stage: DataFrame, history: DataFrame) -> DataFrame:
    """Label each staged location 'new', 'unchanged' or 'changed' against its current version."""
    current = current_versions(history).select(
        "location_id", F.col("location_sk").alias("current_sk"), *[F.col(a).alias(f"cur_{a}") for a in ZONE_ATTRIBUTES]
    )
    joined = stage.join(current, "location_id", "left")
    change = (
        F.when(F.col("current_sk").isNull(), F.lit("new"))
        .when(same_attributes("", "cur_"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return joined.select("location_id", change.alias("change"), "current_sk", *ZONE_ATTRIBUTES)


def next_ordinals(versions: DataFrame) -> DataFrame:
    """(location_id, next_ordinal): an ordinal that gives each location a version key no stored version has.

    It exceeds the number of the location's versions, and the ordinal of every
    stored key between location_id * 1e6 and the next location's keys, whichever
    location has it: keys from another numbering may lie there.
    """
    owned = versions.groupBy("location_id").agg(F.count(F.lit(1)).alias("taken"))
    base = F.lit(LOCATION_SK_BASE)
    ranges = versions.groupBy(F.floor(F.col("location_sk") / base).cast("int").alias("location_id")).agg(F.max(F.pmod("location_sk", base)).alias("taken"))
    return owned.unionByName(ranges).groupBy("location_id").agg((F.max("taken") + 1).alias("next_ordinal"))


def scd2_new_versions(stage: DataFrame, history: DataFrame, load_time: dt.datetime, stored: DataFrame | None = None) -> DataFrame:
    """Versions that applying the stage at load_time opens, in history form.

    ``stored`` has all stored versions if ``history`` is only what was known at
    load_time. Keys follow from the stored ones (``next_ordinals``), so a retry
    opens the same keys and a repeated stage opens none.
    """
    classified = scd2_classify(stage, history).filter(F.col("change") != "unchanged")
    ordinals = next_ordinals(history if stored is None else stored)
    t = F.lit(load_time).cast("timestamp_ntz")
    return (
        classified.join(ordinals, "location_id", "left")
        .select(
            location_sk(F.col("location_id"), F.coalesce("next_ordinal", F.lit(1))).alias("location_sk"),
            F.col("location_id").cast("int").alias("location_id"),
            *ZONE_ATTRIBUTES,
            t.alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
            F.lit(True).alias("is_current"),
        )
    )


def check_load_time(history: DataFrame, load_time: dt.datetime) -> None:
    latest = history.agg(F.max("valid_from").alias("m")).first()["m"]
    if latest is not None and latest >= load_time:
        raise ValueError(f"load time {load_time} is not later than stored valid_from {latest}")


def check_new_keys_unused(new_versions: DataFrame, history: DataFrame) -> None:
    clash = new_versions.join(history.select("location_sk"), "location_sk", "left_semi").limit(1).count()
    if clash:
        raise ValueError("a new location version key is already used by the stored history")


def scd2_apply(stage: DataFrame, history: DataFrame, load_time: dt.datetime, check: bool = True) -> DataFrame:
    """The whole history after applying a stage at load_time.

    New locations open a version; a changed location closes every open
    version at load_time and opens a new one; other rows are kept untouched.
    """
    if check:
        check_load_time(history, load_time)
    opened = scd2_new_versions(stage, history, load_time)
    if check:
        check_new_keys_unused(opened, history)
    t = F.lit(load_time).cast("timestamp_ntz")
    changed_ids = opened.select("location_id").withColumn("_changed", F.lit(True))
    existing = history.join(changed_ids, "location_id", "left")
    closing = F.col("_changed").isNotNull() & F.col("valid_to").isNull()
    kept = existing.select(
        "location_sk",
        "location_id",
        *ZONE_ATTRIBUTES,
        "valid_from",
        F.when(closing, t).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    return kept.select(*LOCATION_DIM_COLUMNS).unionByName(opened.select(*LOCATION_DIM_COLUMNS))


def history_from_stages(stages: DataFrame, order_col: str = "valid_from") -> DataFrame:
    """Build a history from scratch out of successive stages.

    ``stages`` holds (location_id, <order_col>, borough, zone, service_zone):
    one row per location and load it was staged in. Applying the loads in
    order opens a version at a location's first stage and at every later
    stage whose attributes differ from its previous one; loads that do not
    stage a location leave it as it was. Returns every stage row with the
    ordinal of the version current after that load (``version``) and a flag
    ``opens`` for the rows that open one.
    """
    w = Window.partitionBy("location_id").orderBy(order_col)
    prev = {a: F.lag(a).over(w) for a in ZONE_ATTRIBUTES}
    first = F.lag(F.lit(1)).over(w).isNull()
    differs = F.lit(False)
    for a in ZONE_ATTRIBUTES:
        differs = differs | ~F.col(a).eqNullSafe(prev[a])
    flagged = stages.withColumn("opens", first | differs)
    running = Window.partitionBy("location_id").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return flagged.withColumn("version", F.sum(F.col("opens").cast("int")).over(running))


def versions_from_stages(staged: DataFrame, order_col: str = "valid_from") -> DataFrame:
    """History rows (explicit valid_to, is_current) from the output of history_from_stages."""
    opened = staged.filter("opens")
    w = Window.partitionBy("location_id").orderBy(order_col)
    nxt = F.lead(order_col).over(w)
    return opened.select(
        location_sk(F.col("location_id"), F.col("version")).alias("location_sk"),
        F.col("location_id").cast("int").alias("location_id"),
        *ZONE_ATTRIBUTES,
        F.col(order_col).cast("timestamp_ntz").alias("valid_from"),
        nxt.cast("timestamp_ntz").alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def explicit_history(versions: DataFrame) -> DataFrame:
    """Each version closes when the location's next one opens, and only the last is current.

    Closing dates and flags that the versions may carry are not read, so a
    history with several open versions, gaps, overlaps or wrong flags comes back
    repaired: same rows and keys, one open version for each location. Versions
    are ordered by valid_from, then location_sk.
    """
    w = Window.partitionBy("location_id").orderBy("valid_from", "location_sk")
    nxt = F.lead("valid_from").over(w)
    return versions.select(
        "location_sk",
        "location_id",
        *ZONE_ATTRIBUTES,
        "valid_from",
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def location_history_check(history: DataFrame) -> DataFrame:
    """One row per location and Type 2 rule its versions break, with its version count."""
    w = Window.partitionBy("location_id").orderBy("valid_from", "location_sk")
    per_id = Window.partitionBy("location_id")
    nxt = F.lead("valid_from").over(w)
    v = history.select(
        "location_id",
        "valid_from",
        "valid_to",
        "is_current",
        nxt.alias("next_from"),
        F.count(F.lit(1)).over(per_id).alias("versions"),
        F.sum(F.col("valid_to").isNull().cast("int")).over(per_id).alias("open_versions"),
    )
    problems = F.array(
        F.when(F.col("open_versions") > 1, F.lit("several_open_versions")),
        F.when(F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("next_from")), F.lit("gap")),
        F.when(F.col("valid_to").isNotNull() & (F.col("valid_to") > F.col("next_from")), F.lit("overlap")),
        F.when(~F.col("is_current").eqNullSafe(F.col("valid_to").isNull()), F.lit("flag_mismatch")),
        F.when(F.col("valid_to") <= F.col("valid_from"), F.lit("inverted_interval")),
    )
    return (
        v.select("location_id", "versions", F.explode(problems).alias("problem"))
        .filter(F.col("problem").isNotNull())
        .groupBy("location_id", "problem")
        .agg(F.max("versions").cast("long").alias("versions"))
    )


def zone_change_log(history: DataFrame) -> DataFrame:
    """Every attribute change between consecutive versions of a location."""
    w = Window.partitionBy("location_id").orderBy("valid_from", "location_sk")
    v = history.select(
        "location_id",
        F.col("valid_from").alias("changed_at"),
        F.lag(F.lit(1)).over(w).isNotNull().alias("has_prev"),
        *[F.col(a).alias(f"new_{a}") for a in ZONE_ATTRIBUTES],
        *[F.lag(a).over(w).alias(f"old_{a}") for a in ZONE_ATTRIBUTES],
    ).filter("has_prev")
    changes = F.array(
        *[
            F.when(
                ~F.col(f"old_{a}").eqNullSafe(F.col(f"new_{a}")),
                F.struct(F.lit(a).alias("attribute"), F.col(f"old_{a}").alias("old_value"), F.col(f"new_{a}").alias("new_value")),
            )
            for a in ZONE_ATTRIBUTES
        ]
    )
    return (
        v.select("location_id", "changed_at", F.explode(changes).alias("c"))
        .filter(F.col("c").isNotNull())
        .select("location_id", "changed_at", "c.attribute", "c.old_value", "c.new_value")
    )


def zone_snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Zones added, removed or changed between two lookups (each one row per location_id)."""
    o = old.select("location_id", *[F.col(a).alias(f"old_{a}") for a in ZONE_ATTRIBUTES], F.lit(True).alias("_in_old"))
    n = new.select("location_id", *[F.col(a).alias(f"new_{a}") for a in ZONE_ATTRIBUTES], F.lit(True).alias("_in_new"))
    j = o.join(n, "location_id", "full")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(~same_attributes("old_", "new_"), F.lit("changed"))
    )
    return (
        j.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select(
            "location_id",
            "change",
            *[f"old_{a}" for a in ZONE_ATTRIBUTES],
            *[f"new_{a}" for a in ZONE_ATTRIBUTES],
        )
    )
