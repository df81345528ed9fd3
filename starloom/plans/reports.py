"""Analytical reports over the star schema.

Each report takes a ``Star`` (stored warehouse or derived plan). Facts are
first reduced by the keys a report needs, with map-side partial
aggregation, and only then joined to the dimensions: the fact side never
crosses the network at full width, and a hot pickup zone is just one more
partial sum per task. Location versions are broadcast after a size check.
Reports on calendar attributes reduce facts to the pickup hour (calendar
keys count microseconds, so the hour is exact integer arithmetic on the
key) and join an hour-level view of the calendar dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.star import Star
from starloom.session import bounded_broadcast

MONEY = "decimal(18,2)"


def _sum_money(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _share(num: str, den: str) -> Column:
    return (F.col(num).cast("double") / F.col(den).cast("double"))


# Microseconds per hour: calendar keys are microseconds since 1970-01-01.
HOUR_US = 3_600_000_000

# Calendar attributes that are the same for every member within one hour.
HOURLY_ATTRIBUTES = ["hour", "day", "month", "year", "weekday", "weekday_name", "is_weekend", "time_of_day"]


def hour_bucket(key: str) -> Column:
    """Hour of a calendar key: floor(key / one hour), exact in integer arithmetic."""
    return F.expr(f"({key} - pmod({key}, {HOUR_US})) div {HOUR_US}")


def pickup_hours(star: Star, *attrs: str) -> DataFrame:
    """Calendar members reduced to one row per hour, with hour-level attributes.

    Every attribute used here is constant within an hour, so facts can be
    reduced to (hour, ...) before the join: the shuffle is bounded by the
    calendar hours the data covers, not by the trips.
    """
    unknown = set(attrs) - set(HOURLY_ATTRIBUTES)
    if unknown:
        raise ValueError(f"not constant within an hour: {sorted(unknown)}")
    # The attributes are constant per hour, so distinct rows are one per hour
    # (a hash aggregate, combined map-side).
    return star.datetime_dim.select(hour_bucket("datetime_id").alias("pickup_hour"), *attrs).distinct()


def versions(star: Star, role: str, *attrs: str) -> DataFrame:
    """Location versions keyed for the pickup or dropoff role, attributes prefixed by the role."""
    v = star.location_dim.select(
        F.col("location_sk").alias(f"{role}_location_sk"), *[F.col(a).alias(f"{role}_{a}") for a in attrs]
    )
    return bounded_broadcast(v)


def trips_by_borough_time_of_day(star: Star) -> DataFrame:
    """Trips, tipped trips, tipped share and revenue per pickup borough (as loaded) and pickup time of day."""
    part = star.facts.groupBy(hour_bucket("pickup_datetime_id").alias("pickup_hour"), "pickup_location_sk").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_tipped").alias("tipped"),
        F.sum("total_amount").alias("rev"),
    )
    j = part.join(pickup_hours(star, "time_of_day"), "pickup_hour").join(
        versions(star, "pickup", "borough"), "pickup_location_sk"
    )
    return (
        j.groupBy("pickup_borough", "time_of_day")
        .agg(F.sum("n").alias("trips"), F.sum("tipped").alias("tipped_trips"), _sum_money("rev").alias("revenue"))
        .select(
            "pickup_borough",
            "time_of_day",
            F.col("trips").cast("long"),
            F.col("tipped_trips").cast("long"),
            _share("tipped_trips", "trips").alias("tipped_share"),
            "revenue",
        )
    )


def hourly_demand_by_zone(star: Star) -> DataFrame:
    """Trips and revenue per pickup location, weekday and hour, pooling a location's versions, for demand planning."""
    part = star.facts.groupBy(hour_bucket("pickup_datetime_id").alias("pickup_hour"), "pickup_location_sk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev")
    )
    j = part.join(pickup_hours(star, "weekday", "hour"), "pickup_hour").join(
        versions(star, "pickup", "location_id"), "pickup_location_sk"
    )
    return j.groupBy("pickup_location_id", "weekday", "hour").agg(
        F.sum("n").cast("long").alias("trips"), _sum_money("rev").alias("revenue")
    )


def weekday_weekend_profile(star: Star) -> DataFrame:
    """Weekday against weekend trips per time of day: count and mean stored duration, distance and total."""
    part = star.facts.groupBy(hour_bucket("pickup_datetime_id").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("trip_duration_minutes").alias("dur"),
        F.sum("trip_distance").alias("dist"),
        F.sum("total_amount").alias("tot"),
    )
    j = part.join(pickup_hours(star, "is_weekend", "time_of_day"), "pickup_hour")
    g = j.groupBy("is_weekend", "time_of_day").agg(
        F.sum("n").alias("trips"), F.sum("dur").alias("dur"), F.sum("dist").alias("dist"), F.sum("tot").alias("tot")
    )
    return g.select(
        "is_weekend",
        "time_of_day",
        F.col("trips").cast("long"),
        (F.col("dur").cast("double") / F.col("trips")).alias("avg_duration"),
        (F.col("dist").cast("double") / F.col("trips")).alias("avg_distance"),
        (F.col("tot").cast("double") / F.col("trips")).alias("avg_total"),
    )


def tip_rate_by_payment_type(star: Star) -> DataFrame:
    """Tipping rate and tip total per payment type, with its description (null for codes without a member)."""
    g = star.facts.groupBy("payment_type_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if("is_tipped").alias("tipped_trips"),
        _sum_money("tip_amount").alias("tip_total"),
    )
    j = g.join(star.payment_dim, "payment_type_id", "left")
    return j.select(
        "payment_type_id",
        "payment_description",
        "trips",
        "tipped_trips",
        _share("tipped_trips", "trips").alias("tipped_share"),
        "tip_total",
    )


def revenue_by_vendor_month(star: Star) -> DataFrame:
    """Fare, tip and total revenue per vendor and load period; late trips count in their file's period."""
    g = star.facts.groupBy("vendor_id", "load_year", "load_month").agg(
        F.count(F.lit(1)).alias("trips"),
        _sum_money("fare_amount").alias("fare_revenue"),
        _sum_money("tip_amount").alias("tip_revenue"),
        _sum_money("total_amount").alias("total_revenue"),
    )
    j = g.join(star.vendor_dim, "vendor_id", "left")
    return j.select(
        "vendor_id", "load_year", "load_month", "vendor_name", "trips", "fare_revenue", "tip_revenue", "total_revenue"
    )


def speed_by_hour(star: Star) -> DataFrame:
    """Mean stored speed and the number of trips capped at 120 mph per pickup hour."""
    part = star.facts.groupBy(hour_bucket("pickup_datetime_id").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("avg_speed_mph").alias("spd"),
        F.count_if(F.col("avg_speed_mph") == F.lit(120).cast("decimal(6,2)")).alias("capped"),
    )
    j = part.join(pickup_hours(star, "hour"), "pickup_hour")
    g = j.groupBy("hour").agg(F.sum("n").alias("trips"), F.sum("spd").alias("spd"), F.sum("capped").alias("capped"))
    return g.select(
        "hour",
        F.col("trips").cast("long"),
        (F.col("spd").cast("double") / F.col("trips")).alias("avg_speed"),
        F.col("capped").cast("long").alias("capped_trips"),
    )


def borough_flow_matrix(star: Star) -> DataFrame:
    """Trips, mean distance and revenue per (pickup borough, drop-off borough) pair; not symmetric."""
    part = star.facts.groupBy("pickup_location_sk", "dropoff_location_sk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("trip_distance").alias("dist"), F.sum("total_amount").alias("rev")
    )
    j = part.join(versions(star, "pickup", "borough"), "pickup_location_sk").join(
        versions(star, "dropoff", "borough"), "dropoff_location_sk"
    )
    g = j.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("n").alias("trips"), F.sum("dist").alias("dist"), _sum_money("rev").alias("revenue")
    )
    return g.select(
        "pickup_borough",
        "dropoff_borough",
        F.col("trips").cast("long"),
        (F.col("dist").cast("double") / F.col("trips")).alias("avg_distance"),
        "revenue",
    )


def top_pickup_zones_by_month(star: Star, top: int = 10) -> DataFrame:
    """The busiest pickup locations of each load period (ties to the smaller id), with the zone name loaded."""
    part = star.facts.groupBy("load_year", "load_month", "pickup_location_sk").agg(F.count(F.lit(1)).alias("n"))
    j = part.join(versions(star, "pickup", "location_id", "zone"), "pickup_location_sk")
    g = j.groupBy("load_year", "load_month", F.col("pickup_location_id").alias("location_id")).agg(
        F.sum("n").cast("long").alias("trips"), F.max("pickup_zone").alias("zone")
    )
    w = Window.partitionBy("load_year", "load_month").orderBy(F.col("trips").desc(), F.col("location_id").asc())
    return (
        g.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("load_year", "load_month", "rank", "location_id", "zone", "trips")
    )


def airport_trip_summary(star: Star) -> DataFrame:
    """Per load period: trips, airport trips (rate code 2 or 3, or an airport fee), their share and revenue."""
    airport = F.coalesce(F.col("ratecode_id").isin(2, 3) | (F.col("airport_fee") > 0), F.lit(False))
    g = star.facts.groupBy("load_year", "load_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(airport).alias("airport_trips"),
        F.coalesce(F.sum(F.when(airport, F.col("total_amount"))), F.lit(0)).cast(MONEY).alias("airport_revenue"),
    )
    return g.select(
        "load_year", "load_month", "trips", "airport_trips", _share("airport_trips", "trips").alias("airport_share"), "airport_revenue"
    )


def fare_per_mile_by_ratecode(star: Star) -> DataFrame:
    """Trips, distance, fare and fare per mile per rate code, with the rate description."""
    g = star.facts.groupBy("ratecode_id").agg(
        F.count(F.lit(1)).alias("trips"),
        _sum_money("trip_distance").alias("total_distance"),
        _sum_money("fare_amount").alias("total_fare"),
    )
    j = g.join(star.ratecode_dim, "ratecode_id", "left")
    return j.select(
        "ratecode_id",
        "rate_description",
        "trips",
        "total_distance",
        "total_fare",
        F.try_divide(F.col("total_fare").cast("double"), F.col("total_distance").cast("double")).alias("fare_per_mile"),
    )


def daily_revenue_moving_average(star: Star) -> DataFrame:
    """Daily trips and revenue with a trailing 7-calendar-day mean of revenue.

    The window runs over daily totals (one row per date), ordered by day
    number with a range frame, so missing days count as zero.
    """
    part = star.facts.groupBy(hour_bucket("pickup_datetime_id").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev")
    )
    j = part.join(pickup_hours(star, "year", "month", "day"), "pickup_hour")
    daily = j.groupBy(F.make_date("year", "month", "day").alias("pickup_date")).agg(
        F.sum("n").cast("long").alias("trips"), _sum_money("rev").alias("revenue")
    )
    day_no = F.datediff(F.col("pickup_date"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "pickup_date", "trips", "revenue", (F.sum(F.col("revenue").cast("double")).over(w) / 7.0).alias("revenue_7d_avg")
    )


def month_over_month_borough_growth(star: Star) -> DataFrame:
    """Trips per pickup borough and load period, against the same borough's previous calendar period."""
    part = star.facts.groupBy("load_year", "load_month", "pickup_location_sk").agg(F.count(F.lit(1)).alias("n"))
    j = part.join(versions(star, "pickup", "borough"), "pickup_location_sk")
    cur = j.groupBy("pickup_borough", "load_year", "load_month").agg(F.sum("n").cast("long").alias("trips"))
    period_no = F.col("load_year") * 12 + F.col("load_month") - 1
    prev = cur.select(
        "pickup_borough", (period_no + 1).alias("_p"), F.col("trips").alias("prev_trips")
    )
    out = cur.withColumn("_p", period_no).join(prev, ["pickup_borough", "_p"], "left")
    return out.select(
        "pickup_borough",
        "load_year",
        "load_month",
        "trips",
        "prev_trips",
        ((F.col("trips") - F.col("prev_trips")).cast("double") / F.col("prev_trips").cast("double")).alias("growth"),
    )


def duration_percentiles_by_borough(star: Star) -> DataFrame:
    """Exact nearest-rank p50 and p90 of stored durations per pickup borough.

    Stored durations have two decimals and at most 300 minutes, so each
    borough has at most 30,000 distinct values: the facts reduce to a
    (borough, value, count) histogram with partial aggregation, and the
    ranks come from a running count over that histogram. No borough's trips
    are ever gathered in one task.
    """
    part = star.facts.groupBy("pickup_location_sk", "trip_duration_minutes").agg(F.count(F.lit(1)).alias("n"))
    j = part.join(versions(star, "pickup", "borough"), "pickup_location_sk")
    hist = j.groupBy("pickup_borough", "trip_duration_minutes").agg(F.sum("n").alias("n"))
    w_run = Window.partitionBy("pickup_borough").orderBy("trip_duration_minutes").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("pickup_borough")
    ranked = hist.select(
        "pickup_borough",
        "trip_duration_minutes",
        F.sum("n").over(w_run).alias("cum"),
        F.sum("n").over(w_all).alias("total"),
    )
    return ranked.groupBy("pickup_borough").agg(
        F.max("total").cast("long").alias("trips"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("trip_duration_minutes"))).alias("p50"),
        F.min(F.when(F.col("cum") * 10 >= F.col("total") * 9, F.col("trip_duration_minutes"))).alias("p90"),
    )


def trips_by_zone_version(star: Star) -> DataFrame:
    """Trips and revenue per pickup location version; facts stay with the version they were loaded with."""
    part = star.facts.groupBy("pickup_location_sk").agg(F.count(F.lit(1)).alias("trips"), _sum_money("total_amount").alias("revenue"))
    v = bounded_broadcast(star.location_dim.select(F.col("location_sk").alias("pickup_location_sk"), "location_id", "valid_from", "zone"))
    return part.join(v, "pickup_location_sk").select("location_id", "valid_from", "zone", "trips", "revenue")


def passenger_count_distribution(star: Star) -> DataFrame:
    """Trips and share per stored passenger count within each load period."""
    g = star.facts.groupBy("load_year", "load_month", "passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("load_year", "load_month")
    return g.select(
        "load_year", "load_month", "passenger_count", "trips", (F.col("trips") / F.sum("trips").over(w)).alias("share")
    )


def surcharge_revenue_by_borough(star: Star) -> DataFrame:
    """Congestion surcharge, central-district fee and airport fee totals per pickup borough and load period."""
    part = star.facts.groupBy("load_year", "load_month", "pickup_location_sk").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("congestion_surcharge").alias("c"),
        F.sum("cbd_congestion_fee").alias("b"),
        F.sum("airport_fee").alias("a"),
    )
    j = part.join(versions(star, "pickup", "borough"), "pickup_location_sk")
    return j.groupBy("pickup_borough", "load_year", "load_month").agg(
        F.sum("n").cast("long").alias("trips"),
        _sum_money("c").alias("congestion_total"),
        _sum_money("b").alias("cbd_total"),
        _sum_money("a").alias("airport_total"),
    )


def store_and_forward_share(star: Star) -> DataFrame:
    """Share of each vendor's trips that were held in the vehicle before sending."""
    g = star.facts.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("store_and_fwd_flag") == "Y").alias("stored_trips")
    )
    j = g.join(star.vendor_dim, "vendor_id", "left")
    return j.select("vendor_id", "vendor_name", "trips", "stored_trips", _share("stored_trips", "trips").alias("stored_share"))
