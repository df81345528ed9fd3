"""Boundary rows for the trip rules: each row changes one thing of a valid base trip."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from starloom.operators import cleaning, dimensions
from starloom.schema import RAW_TRIP_SCHEMA

BASE = dict(
    vendorid=1,
    tpep_pickup_datetime=dt.datetime(2025, 1, 6, 8, 0, 0),
    tpep_dropoff_datetime=dt.datetime(2025, 1, 6, 8, 10, 0),
    passenger_count=2,
    trip_distance=2.0,
    ratecodeid=1,
    store_and_fwd_flag="N",
    pulocationid=1,
    dolocationid=2,
    payment_type=1,
    fare_amount=10.0,
    extra=0.0,
    mta_tax=0.0,
    tip_amount=2.0,
    tolls_amount=0.0,
    improvement_surcharge=0.0,
    total_amount=12.0,
    congestion_surcharge=0.0,
    airport_fee=0.0,
    cbd_congestion_fee=0.0,
    source_file="landing/trips_2025-01/a.parquet",
)


def trip(i: int, **change):
    row = dict(BASE, source_row=i)
    if "seconds" in change:
        row["tpep_dropoff_datetime"] = row["tpep_pickup_datetime"] + dt.timedelta(seconds=change.pop("seconds"))
    row.update(change)
    return tuple(row[f.name] for f in RAW_TRIP_SCHEMA.fields)


NAN = math.nan
# (change, survives prepare_trips)
CASES = [
    ({}, True),
    ({"trip_distance": 0.0}, False),
    ({"trip_distance": -1.0}, False),
    ({"trip_distance": None}, False),
    ({"trip_distance": NAN}, False),
    ({"seconds": 0}, False),
    ({"seconds": -60}, False),
    ({"trip_distance": 1000.0}, True),
    ({"trip_distance": 1000.01}, False),
    ({"seconds": 59}, False),
    ({"seconds": 60}, True),
    ({"seconds": 18000}, True),
    ({"seconds": 18001}, False),
    ({"fare_amount": 0.0, "total_amount": 0.0}, True),
    ({"fare_amount": 10000.0, "total_amount": 10000.0}, True),
    ({"fare_amount": 10000.01}, False),
    ({"total_amount": 10000.01}, False),
    ({"fare_amount": -0.01}, False),
    ({"total_amount": None}, False),
    ({"tip_amount": NAN}, False),
    ({"tolls_amount": -0.01}, False),
    ({"extra": None}, False),
    ({"mta_tax": -0.5, "cbd_congestion_fee": None}, True),
    ({"tip_amount": 0.0}, True),
    ({"passenger_count": None}, True),
    ({"passenger_count": 0}, True),
    ({"congestion_surcharge": None, "airport_fee": NAN, "store_and_fwd_flag": None}, True),
    ({"ratecodeid": 99}, True),
    ({"ratecodeid": None}, True),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([trip(i, **c) for i, (c, _) in enumerate(CASES)], RAW_TRIP_SCHEMA)


def test_prepare_trips_keeps_exactly_the_valid_rows(lines):
    kept = {r["source_row"] for r in cleaning.prepare_trips(lines).collect()}
    assert kept == {i for i, (_, ok) in enumerate(CASES) if ok}


def test_quarantine_and_facts_partition_all_lines(lines):
    reasons = {r["source_row"]: r["reason"] for r in cleaning.quarantine_rejected_trips(lines).collect()}
    facts = {r["source_row"] for r in cleaning.fact_lines(cleaning.prepare_trips(lines)).collect()}
    assert not set(reasons) & facts
    assert set(reasons) | facts == set(range(len(CASES)))
    assert reasons[1] == "distance_not_positive"
    assert reasons[5] == "dropoff_not_after_pickup"
    assert reasons[8] == "distance_over_1000"
    assert reasons[9] == "duration_out_of_range"
    assert reasons[17] == "negative_money"
    assert reasons[27] == "ratecode_not_1_to_6"


def test_metrics_and_defaults(lines):
    rows = {r["source_row"]: r for r in cleaning.prepare_trips(lines).collect()}
    base = rows[0]
    assert base["trip_duration_minutes"] == 10.0 and base["avg_speed_mph"] == 12.0 and base["is_tipped"]
    assert rows[7]["avg_speed_mph"] == 120.0
    assert abs(rows[11]["avg_speed_mph"] - 0.4) < 1e-12
    assert rows[23]["is_tipped"] is False
    assert rows[24]["passenger_count"] == 1 and rows[25]["passenger_count"] == 0
    filled = rows[26]
    assert (filled["congestion_surcharge"], filled["airport_fee"], filled["store_and_fwd_flag"]) == (0.0, 0.0, "N")
    assert rows[22]["mta_tax"] == -0.5 and rows[22]["cbd_congestion_fee"] is None


def test_calendar_attributes(spark):
    hours = [4, 5, 11, 12, 16, 17, 20, 21]
    expected = ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night"]
    stamps = [dt.datetime(2025, 1, 6, h, 30) for h in hours] + [dt.datetime(2025, 1, d, 9) for d in (3, 4, 5)]
    df = spark.createDataFrame([(s,) for s in stamps], "full_datetime timestamp_ntz")
    got = {r["full_datetime"]: r for r in dimensions.with_calendar(df).collect()}
    assert [got[s]["time_of_day"] for s in stamps[:8]] == expected
    days = [got[s] for s in stamps[8:]]
    assert [d["weekday"] for d in days] == [4, 5, 6]
    assert [d["is_weekend"] for d in days] == [False, True, True]
    assert [d["weekday_name"] for d in days] == ["Friday", "Saturday", "Sunday"]
    assert got[stamps[0]]["datetime_id"] == int(dt.datetime(2025, 1, 6, 4, 30).replace(tzinfo=dt.timezone.utc).timestamp()) * 10**6


def test_conform_rounds_half_away_and_fails_on_overflow(spark):
    from starloom.operators.facts import conform_fact_types
    from pyspark.sql import functions as F

    base = spark.createDataFrame([trip(0)], RAW_TRIP_SCHEMA)
    prepared = cleaning.prepare_trips(base).withColumn("fare_amount", F.lit(1.005))
    assert str(conform_fact_types(prepared).first()["fare_amount"]) == "1.01"
    too_big = cleaning.prepare_trips(base).withColumn("tip_amount", F.lit(1_000_000.0))
    with pytest.raises(Exception, match="does not fit"):
        conform_fact_types(too_big).collect()
    infinite = cleaning.prepare_trips(base).withColumn("tip_amount", F.lit(math.inf))
    with pytest.raises(Exception, match="does not fit"):
        conform_fact_types(infinite).collect()


def test_period_is_the_folder_holding_the_file(spark):
    from pyspark.sql import functions as F

    from starloom.functions.periods import in_period, period_month, period_year

    paths = ["landing/trips_2025-04/a.parquet", "landing/2025-03/trips_2025-04/b.parquet", "landing/trips_2025-03/c.parquet"]
    df = spark.createDataFrame([(p,) for p in paths], "source_file string")
    got = df.select(period_year(F.col("source_file")), period_month(F.col("source_file")), in_period(F.col("source_file"), 2025, 3)).collect()
    assert [tuple(r) for r in got] == [(2025, 4, False), (2025, 4, False), (2025, 3, True)]
