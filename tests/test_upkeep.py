"""A stored warehouse over time: revised months, takeover of an older history, stored rejects and constraint checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators.quality import check_constraints
from starloom.plans.loader import LoadRejected, incremental_load, load_month, new_warehouse
from starloom.plans.star import Star, derive_star
from starloom.plans.wide import trip_wide_table
from tests.test_warehouse import fact_rows, fresh_root, tiny

HISTORY = "location_sk long, location_id int, borough string, zone string, service_zone string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"


def state(wh):
    tables = (wh.facts(), wh.location_dim(), wh.table("datetime_dim"), wh.table("vendor_dim"), wh.ledger(), wh.rejected())
    return [sorted(tuple(r) for r in t.collect()) for t in tables]


@pytest.mark.parametrize("month", [1, 3])
def test_a_revised_month_replaces_its_draft_only(spark, tiny, month):
    """Also a month with later ones loaded after it: its facts keep the location versions known when it loaded."""
    lines, snaps, ledger = tiny
    revised = F.col("source_file").contains(f"2025-0{month}")
    draft = lines.filter(~revised | (F.col("source_row") != 1)).withColumn("tip_amount", F.when(revised, 0.0).otherwise(F.col("tip_amount")))
    wh, clean = (new_warehouse(spark, fresh_root(), ledger) for _ in range(2))
    incremental_load(clean, lines, snaps)
    incremental_load(wh, draft, snaps)
    before = fact_rows(wh.facts())
    assert before != fact_rows(clean.facts())
    broken = lines.withColumn("vendorid", F.when(F.col("source_row") > 5, 1))
    with pytest.raises(LoadRejected):
        load_month(wh, broken, snaps, 2025, month, reload=True)
    assert fact_rows(wh.facts()) == before
    assert not load_month(wh, lines, snaps, 2025, month)
    assert load_month(wh, lines, snaps, 2025, month, reload=True)
    once = state(wh)
    assert fact_rows(wh.facts()) == fact_rows(clean.facts())
    assert load_month(wh, lines, snaps, 2025, month, reload=True)
    assert state(wh) == once == state(clean)


def test_a_faulty_history_from_another_numbering_is_taken_over(spark, tiny):
    """Stored keys include the one that location 1's next version would get by its own count."""
    lines, snaps, ledger = tiny
    day = lambda m: dt.datetime(2024, m, 1)
    stored = [
        (1, 1, "A", "Old one", "Z", day(10), None, True), (2, 2, "A", "Two", "Z", day(10), None, True), (3, 2, "A", "Two", "Z", day(11), None, False),
        (1_000_002, 9, "C", "Unused", "Z", day(10), day(11), True), (1_000_003, 9, "C", None, "Z", day(12), None, True),
    ]
    wh = new_warehouse(spark, fresh_root(), ledger, spark.createDataFrame(stored, HISTORY))
    assert len(incremental_load(wh, lines, snaps)) == 3
    found = wh.location_dim().collect()
    assert {tuple(r)[:6] for r in found} > {r[:6] for r in stored}
    assert len({r["location_sk"] for r in found}) == len(found)
    assert sorted(r["location_id"] for r in found if r["is_current"]) == sorted({r["location_id"] for r in found})
    assert {r["location_sk"] for r in found if r["location_id"] == 1} == {1, 1_000_004}
    wide = [sorted(map(str, trip_wide_table(s).collect())) for s in (Star.from_warehouse(wh), derive_star(spark, lines, snaps, ledger))]
    assert wide[0] == wide[1]
    before = state(wh)
    assert incremental_load(wh, lines, snaps) == [] and state(wh) == before


def test_stored_rejects_complete_the_facts(spark, tiny):
    lines, snaps, ledger = tiny
    wh = new_warehouse(spark, fresh_root(), ledger)
    incremental_load(wh, lines, snaps)
    assert [tuple(r)[1:] for r in wh.rejected().collect()] == [(2, "ratecode_not_1_to_6", 2025, 1)]
    assert wh.facts().count() + wh.rejected().count() == lines.count()


def test_faults_planted_in_stored_tables_are_counted(spark, tiny):
    lines, snaps, ledger = tiny
    wh = new_warehouse(spark, fresh_root(), ledger)
    incremental_load(wh, lines, snaps)
    counts = lambda: {(r["table_name"], r["constraint_name"]): r["violations"] for r in check_constraints(Star.from_warehouse(wh)).collect() if r["violations"]}
    assert counts() == {}
    march = wh.facts().filter("load_month = 3")
    repeated = march.unionByName(march.withColumn("pickup_location_sk", F.lit(77).cast("long")))
    wh.write_fact_partition(spark.createDataFrame(repeated.collect(), repeated.schema), 2025, 3)
    wh.append("vendor_dim", spark.createDataFrame([(1, "Again")], "vendor_id int, vendor_name string"))
    assert counts() == {("trips_fact", "pk"): 2, ("trips_fact", "fk_pickup_location_sk"): 1, ("vendor_dim", "pk"): 2}


def test_the_wide_table_shuffles_no_facts(spark, tiny):
    lines, snaps, ledger = tiny
    wh = new_warehouse(spark, fresh_root(), ledger)
    incremental_load(wh, lines, snaps)
    plan = trip_wide_table(Star.from_warehouse(wh))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
