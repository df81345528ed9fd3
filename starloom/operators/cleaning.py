"""Trip validation, metrics, defaults and business rules.

All steps are narrow (no shuffle): they fuse into the scan's whole-stage
code. A NaN never passes a test, matching the rule that a missing value
fails any test on it (Spark orders NaN above every number, so comparisons
alone would let it through).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import seconds_between
from starloom.schema import DROPOFF, NON_NEGATIVE_MONEY, PICKUP, VALID_RATECODES

MAX_DISTANCE = 1000.0
MAX_FARE = 10000.0
MAX_TOTAL = 10000.0
MIN_DURATION_MINUTES = 1.0
MAX_DURATION_MINUTES = 300.0
MAX_SPEED = 120.0

# Defaults for missing values, applied before the business rules.
FILL_DEFAULTS = {
    "passenger_count": 1,
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
    "store_and_fwd_flag": "N",
}


def is_number(c: Column) -> Column:
    """True when a double is present and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def positive_distance() -> Column:
    c = F.col("trip_distance")
    return is_number(c) & (c > 0)


def dropoff_after_pickup() -> Column:
    return F.coalesce(F.col(DROPOFF) > F.col(PICKUP), F.lit(False))


def clean_trips(df: DataFrame) -> DataFrame:
    """Keep lines with a positive distance and a drop-off strictly after pickup."""
    return df.filter(positive_distance() & dropoff_after_pickup())


def duration_minutes() -> Column:
    """Exact seconds from pickup to drop-off over 60, unrounded."""
    return seconds_between(F.col(PICKUP), F.col(DROPOFF)).cast("double") / F.lit(60.0)


def clamp_speed(raw: Column) -> Column:
    """Cap a speed to [0, 120]; a missing speed stays missing."""
    return F.when(raw > MAX_SPEED, F.lit(MAX_SPEED)).when(raw < 0, F.lit(0.0)).otherwise(raw)


def raw_speed() -> Column:
    """Distance over hours, before the cap."""
    return F.try_divide(F.col("trip_distance"), F.col("trip_duration_minutes") / F.lit(60.0))


def add_trip_metrics(df: DataFrame) -> DataFrame:
    """Add trip_duration_minutes, avg_speed_mph (capped to 0-120) and is_tipped."""
    tip = F.col("tip_amount")
    return df.withColumn("trip_duration_minutes", duration_minutes()).withColumns(
        {
            "avg_speed_mph": clamp_speed(raw_speed()),
            "is_tipped": F.coalesce(is_number(tip) & (tip > 0), F.lit(False)),
        }
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Missing passenger count becomes 1, missing surcharges 0, a missing flag 'N'."""
    return df.fillna(FILL_DEFAULTS)


def within_caps() -> Column:
    return (
        (is_number(F.col("trip_distance")) & (F.col("trip_distance") <= MAX_DISTANCE))
        & (is_number(F.col("fare_amount")) & (F.col("fare_amount") <= MAX_FARE))
        & (is_number(F.col("total_amount")) & (F.col("total_amount") <= MAX_TOTAL))
    )


def duration_in_range() -> Column:
    d = F.col("trip_duration_minutes")
    return is_number(d) & d.between(MIN_DURATION_MINUTES, MAX_DURATION_MINUTES)


def money_not_negative() -> Column:
    cond = F.lit(True)
    for c in NON_NEGATIVE_MONEY:
        cond = cond & is_number(F.col(c)) & (F.col(c) >= 0)
    return cond


def apply_business_rules(df: DataFrame) -> DataFrame:
    """Distance and money caps, the 1-300 minute duration window, no negative money."""
    return df.filter(F.coalesce(within_caps() & duration_in_range() & money_not_negative(), F.lit(False)))


def prepare_trips(df: DataFrame) -> DataFrame:
    """Clean, add metrics, fill defaults and apply the business rules, in that order."""
    return df.transform(clean_trips).transform(add_trip_metrics).transform(fill_defaults).transform(
        apply_business_rules
    )


def valid_ratecode() -> Column:
    return F.coalesce(F.col("ratecodeid").isin(*VALID_RATECODES), F.lit(False))


def fact_lines(prepared: DataFrame) -> DataFrame:
    """Prepared lines whose rate code is 1-6: the lines that become facts."""
    return prepared.filter(valid_ratecode())


def rejection_reason() -> Column:
    """First rule a landed line breaks, in load order; null for a line that becomes a fact."""
    metrics_duration = duration_minutes()
    d_ok = is_number(metrics_duration) & metrics_duration.between(MIN_DURATION_MINUTES, MAX_DURATION_MINUTES)
    dist = F.col("trip_distance")
    fare = F.col("fare_amount")
    total = F.col("total_amount")
    money = money_not_negative()
    return (
        F.when(~positive_distance(), F.lit("distance_not_positive"))
        .when(~dropoff_after_pickup(), F.lit("dropoff_not_after_pickup"))
        .when(~(is_number(dist) & (dist <= MAX_DISTANCE)), F.lit("distance_over_1000"))
        .when(~F.coalesce(is_number(fare) & (fare <= MAX_FARE), F.lit(False)), F.lit("fare_over_10000"))
        .when(~F.coalesce(is_number(total) & (total <= MAX_TOTAL), F.lit(False)), F.lit("total_over_10000"))
        .when(~F.coalesce(d_ok, F.lit(False)), F.lit("duration_out_of_range"))
        .when(~F.coalesce(money, F.lit(False)), F.lit("negative_money"))
        .when(~valid_ratecode(), F.lit("ratecode_not_1_to_6"))
    )


def quarantine_rejected_trips(lines: DataFrame) -> DataFrame:
    """Every landed line that yields no fact, with the first rule it breaks."""
    return (
        lines.select("source_file", "source_row", rejection_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
