"""Type 2 location history: classification, application, replay and checks."""

from __future__ import annotations

import datetime as dt

from starloom.operators import history
from starloom.schema import LOCATION_DIM_SCHEMA

T1, T2, T3 = dt.datetime(2025, 2, 1, 2), dt.datetime(2025, 3, 1, 2), dt.datetime(2025, 4, 1, 2)
STAGE = "location_id int, borough string, zone string, service_zone string"


def empty_history(spark):
    return spark.createDataFrame([], LOCATION_DIM_SCHEMA)


def test_three_loads_open_close_and_reopen_versions(spark):
    h0 = empty_history(spark)
    s1 = spark.createDataFrame([(1, "A", "One", "Z"), (2, "A", "Two", "Z"), (3, "B", "Three", None)], STAGE)
    h1 = history.scd2_apply(s1, h0, T1)
    assert h1.filter("is_current").count() == 3

    # t2: 1 unchanged, 2 renamed, 3 not staged (untouched), 4 new.
    s2 = spark.createDataFrame([(1, "A", "One", "Z"), (2, "A", "Two II", "Z"), (4, "C", "Four", "Z")], STAGE)
    labels = {r["location_id"]: r["change"] for r in history.scd2_classify(s2, h1).collect()}
    assert labels == {1: "unchanged", 2: "changed", 4: "new"}
    h2 = history.scd2_apply(s2, h1, T2)
    rows = {(r["location_id"], r["valid_from"]): r for r in h2.collect()}
    old2, new2 = rows[(2, T1)], rows[(2, T2)]
    assert old2["valid_to"] == T2 and old2["is_current"] is False
    assert new2["valid_to"] is None and new2["is_current"] and new2["zone"] == "Two II"
    assert rows[(3, T1)]["is_current"] and rows[(1, T1)]["is_current"]
    assert len({r["location_sk"] for r in rows.values()}) == len(rows) == 5

    # Applying the same stage again adds nothing.
    assert history.scd2_apply(s2, h2, T3).count() == h2.count()

    # t3: 2 gets its old name back; a case-only change counts as a change.
    s3 = spark.createDataFrame([(2, "A", "Two", "Z"), (1, "a", "One", "Z")], STAGE)
    h3 = history.scd2_apply(s3, h2, T3)
    assert h3.filter("location_id = 2").count() == 3
    assert h3.filter("location_id = 1").count() == 2
    assert history.location_history_check(h3).count() == 0


def test_replay_equals_applying_stages_in_order(spark):
    stages = [
        (T1, [(1, "A", "One", "Z"), (2, "A", "Two", "Z")]),
        (T2, [(1, "A", "One", "Z"), (2, "B", "Two", "Z"), (3, "C", "Three", "Z")]),
        (T3, [(2, "A", "Two", "Z"), (3, "C", "Three", None)]),
    ]
    h = empty_history(spark)
    for t, rows in stages:
        h = history.scd2_apply(spark.createDataFrame(rows, STAGE), h, t)
    flat = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], t) for t, rows in stages for r in rows],
        STAGE + ", valid_from timestamp_ntz",
    )
    replayed = history.versions_from_stages(history.history_from_stages(flat, "valid_from"), "valid_from")
    key = ["location_sk", "location_id", "borough", "zone", "service_zone", "valid_from", "valid_to", "is_current"]
    assert sorted(h.select(*key).collect()) == sorted(replayed.select(*key).collect())


def test_history_check_finds_each_problem(spark):
    a, b, c = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)
    rows = [
        (1, 10, "A", "x", "s", a, None, True),
        (2, 10, "A", "y", "s", b, None, True),  # two open versions
        (3, 11, "A", "x", "s", a, a, False),  # inverted interval, then a gap
        (4, 11, "A", "y", "s", b, None, False),  # flag mismatch
        (5, 12, "A", "x", "s", a, c, False),  # overlap with the next version
        (6, 12, "A", "y", "s", b, None, True),
    ]
    problems = {(r["location_id"], r["problem"]) for r in history.location_history_check(spark.createDataFrame(rows, LOCATION_DIM_SCHEMA)).collect()}
    assert problems == {
        (10, "several_open_versions"),
        (11, "inverted_interval"),
        (11, "gap"),
        (11, "flag_mismatch"),
        (12, "overlap"),
    }


def test_change_log_and_snapshot_diff(spark):
    a, b = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    h = spark.createDataFrame(
        [(1, 10, "A", "x", None, a, b, False), (2, 10, "A", "y", None, b, None, True)], LOCATION_DIM_SCHEMA
    )
    log = [tuple(r) for r in history.zone_change_log(h).collect()]
    assert log == [(10, b, "zone", "x", "y")]
    old = spark.createDataFrame([(1, "A", "x", None), (2, "B", "y", "s")], STAGE)
    new = spark.createDataFrame([(1, "A", "x", None), (2, "B ", "y", "s"), (3, "C", "z", "s")], STAGE)
    diff = {r["location_id"]: r["change"] for r in history.zone_snapshot_diff(old, new).collect()}
    assert diff == {2: "changed", 3: "added"}
