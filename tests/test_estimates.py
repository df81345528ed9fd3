"""Estimates, samples, fits and ranks checked against brute-force computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans import approximate, graph
from starloom.schema import DROPOFF, PICKUP


@pytest.fixture(scope="module")
def facts_pd(spark, small):
    from starloom.operators.cleaning import fact_lines

    return fact_lines(jobs.prepared_trips(spark, small)).toPandas()


def test_fare_model_matches_least_squares(spark, small, facts_pd):
    got = {r["ratecodeid"]: r for r in jobs.fare_estimate_model(spark, small).collect()}
    for code, g in facts_pd.groupby("ratecodeid"):
        x = np.column_stack([np.ones(len(g)), g["trip_distance"], g["trip_duration_minutes"]])
        row = got[code]
        assert row["trips"] == len(g)
        if len(g) < 3 or np.linalg.matrix_rank(x) < 3:
            assert row["intercept"] is None
            continue
        coef, *_ = np.linalg.lstsq(x, g["fare_amount"].to_numpy(), rcond=None)
        rmse = math.sqrt(np.mean((x @ coef - g["fare_amount"].to_numpy()) ** 2))
        assert row["intercept"] == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
        assert row["per_mile"] == pytest.approx(coef[1], rel=1e-6, abs=1e-6)
        assert row["per_minute"] == pytest.approx(coef[2], rel=1e-6, abs=1e-6)
        assert row["rmse"] == pytest.approx(rmse, rel=1e-6, abs=1e-6)


def test_fare_quantiles_within_rank_error(spark, small, facts_pd):
    got = {r["pulocationid"]: r for r in jobs.approx_fare_quantiles(spark, small).collect()}
    for zone, g in facts_pd.groupby("pulocationid"):
        fares = np.sort(g["fare_amount"].to_numpy())
        n = len(fares)
        for q, col in ((0.5, "fare_p50"), (0.95, "fare_p95")):
            v = got[zone][col]
            ranks = np.nonzero(fares == v)[0] + 1
            assert len(ranks) and min(abs(ranks - q * n)) <= 0.01 * n + 1


def test_distinct_timestamps_within_two_percent(spark, small):
    prepared = jobs.prepared_trips(spark, small)
    from starloom.sources.trips import with_period

    exact = {
        (r["year"], r["month"]): r["n"]
        for r in with_period(prepared)
        .select("year", "month", F.explode(F.array(PICKUP, DROPOFF)).alias("ts"))
        .groupBy("year", "month")
        .agg(F.countDistinct("ts").alias("n"))
        .collect()
    }
    for r in approximate.approx_distinct_timestamps(prepared).collect():
        assert abs(r["distinct_estimate"] - exact[(r["year"], r["month"])]) <= 0.02 * exact[(r["year"], r["month"])]


def test_top_routes_cover_the_heaviest_pairs(spark, small, facts_pd):
    counts = facts_pd.groupby(["pulocationid", "dolocationid"]).size().sort_values(ascending=False)
    got = jobs.approx_top_routes(spark, small).orderBy("rank").collect()
    n = len(facts_pd)
    c20 = counts.iloc[min(19, len(counts) - 1)]
    returned = {(r["pulocationid"], r["dolocationid"]) for r in got}
    assert len(got) == min(20, len(counts))
    for r in got:
        assert abs(r["est_trips"] - counts[(r["pulocationid"], r["dolocationid"])]) <= 0.001 * n
    for pair, c in counts.items():
        if c > c20 + 0.002 * n:
            assert pair in returned


def test_sample_is_repeatable_and_stratified(spark, small):
    prepared = jobs.prepared_trips(spark, small)
    a = {tuple(r) for r in approximate.stratified_trip_sample(prepared, 0.2, 5).collect()}
    b = {tuple(r) for r in approximate.stratified_trip_sample(prepared.repartition(7), 0.2, 5).collect()}
    assert a == b
    from starloom.operators.cleaning import fact_lines
    from starloom.sources.trips import with_period

    sizes = with_period(fact_lines(prepared)).groupBy("year", "month", "vendorid").count().collect()
    for s in sizes:
        k = sum(1 for x in a if (x[2], x[3], x[4]) == (s["year"], s["month"], s["vendorid"]))
        n = s["count"]
        assert abs(k - n * 0.2) < 1
    everything = approximate.stratified_trip_sample(prepared, 1.0).count()
    assert everything == sum(s["count"] for s in sizes)


def test_flow_rank_matches_power_iteration(spark):
    rows = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (1, 4)]  # zone 4 has no outgoing trips
    df = spark.createDataFrame(
        [(a, b, 1) for a, b in rows], "pulocationid int, dolocationid int, ratecodeid bigint"
    )
    got = {r["location_id"]: r["rank"] for r in graph.zone_flow_rank(df).collect()}
    ids = sorted({x for r in rows for x in r})
    n = len(ids)
    w = np.zeros((n, n))
    for a, b in rows:
        w[ids.index(a), ids.index(b)] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = np.array([sum(r[a] * w[a, b] / out[a] for a in range(n) if out[a]) for b in range(n)])
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    for i, z in enumerate(ids):
        assert got[z] == pytest.approx(r[i], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_demand_forecast_has_every_zone_and_hour_of_the_next_month(spark, small):
    f = jobs.zone_demand_forecast(spark, small).toPandas()
    assert {(t.year, t.month) for t in f["forecast_hour"]} == {(2025, 7)}
    assert (f.groupby("location_id")["forecast_hour"].nunique() == 31 * 24).all() and not f.duplicated(["location_id", "forecast_hour"]).any()
    assert (f["expected_pickups"] >= 0).all() and f["expected_pickups"].sum() > 0
