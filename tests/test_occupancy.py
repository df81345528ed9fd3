"""Peak trips under way, against a count at every possible instant."""

from __future__ import annotations

import datetime as dt
import random

from starloom.operators.occupancy import peak_trips_under_way

DAY = dt.datetime(2025, 3, 30)
SCHEMA = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"


def by_counting(trips):
    days = sorted({d for s, e in trips for d in (s.date(), (e - dt.timedelta(microseconds=1)).date())})
    found = {}
    for day in days:
        midnight = dt.datetime.combine(day, dt.time())
        moments = sorted({midnight, *[s for s, _ in trips if s.date() == day]})
        counts = [(sum(s <= m < e for s, e in trips), m) for m in moments]
        most = max(n for n, _ in counts)
        found[day] = (most, next(m for n, m in counts if n == most))
    return found


def test_peaks_equal_a_count_at_every_instant(spark):
    rng = random.Random(2)
    starts = [DAY + dt.timedelta(minutes=rng.randrange(4000)) for _ in range(400)]
    trips = [(s, s + dt.timedelta(minutes=rng.randrange(1, 300))) for s in starts]
    midnight = DAY + dt.timedelta(days=1)
    trips += [(midnight - dt.timedelta(hours=1), midnight), (midnight, midnight + dt.timedelta(hours=1)), (dt.datetime(2002, 12, 31, 23, 59), dt.datetime(2003, 1, 1, 0, 1))]
    trips += trips[:20]  # repeated trips count
    found = {r["trip_date"]: (r["peak_trips"], r["peak_at"]) for r in peak_trips_under_way(spark.createDataFrame(trips, SCHEMA)).collect()}
    assert found == by_counting(trips)


def test_a_trip_that_ends_when_another_begins_does_not_overlap_it(spark):
    hour = dt.timedelta(hours=1)
    trips = [(DAY, DAY + hour), (DAY + hour, DAY + 2 * hour), (DAY + 23 * hour, DAY + 24 * hour)]
    assert [tuple(r) for r in peak_trips_under_way(spark.createDataFrame(trips, SCHEMA)).collect()] == [(DAY.date(), 1, DAY)]
