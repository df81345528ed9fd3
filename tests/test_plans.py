"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest

from starloom import jobs

REPORTS = [
    "trips_by_borough_time_of_day",
    "hourly_demand_by_zone",
    "borough_flow_matrix",
    "duration_percentiles_by_borough",
    "check_constraints",
    "prepare_trips",
    "duplicate_trip_report",
    "approx_top_routes",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_or_cartesian_product(spark, small, name):
    plan = plan_text(getattr(jobs, name)(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_period_scan_pushes_filter_and_prunes_columns(spark, small):
    df = jobs.scan_trip_month(spark, small, 2025, 3).select("source_file", "fare_amount")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(source_file), StringContains(source_file,2025-03/)]" in plan
    assert "ReadSchema: struct<fare_amount:double,source_file:string>" in plan


def test_derived_facts_never_shuffle_trip_lines(spark, small):
    facts = jobs.star(spark, small).facts
    plan = plan_text(facts)
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") == 3


def test_build_fact_has_one_row_for_each_fact_line_of_the_period(spark, small):
    from starloom.operators.cleaning import fact_lines
    from starloom.sources.trips import with_period

    built = jobs.build_fact(spark, small, 2025, 1).toPandas()
    lines = with_period(fact_lines(jobs.prepared_trips(spark, small))).filter("year = 2025 AND month = 1").toPandas()
    assert len(built) == len(lines) > 0 and built["trip_id"].is_unique
    keys = ["pickup_datetime_id", "dropoff_datetime_id", "pickup_location_sk", "dropoff_location_sk"]
    assert built[keys].notna().all().all()
    assert abs(float(built["fare_amount"].sum()) - lines["fare_amount"].sum()) < 0.01 * len(lines)
