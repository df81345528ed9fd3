lines AS (
  SELECT *,
    CAST(regexp_extract(source_file, '(\d{4})-(\d{2})/[^/]*$', 1) AS INTEGER) AS year,
    CAST(regexp_extract(source_file, '(\d{4})-(\d{2})/[^/]*$', 2) AS INTEGER) AS month
  FROM trip_records
),
cleaned AS (
  SELECT * FROM lines
  WHERE trip_distance > 0 AND NOT isnan(trip_distance)
    AND tpep_dropoff_datetime > tpep_pickup_datetime
),
metered AS (
  SELECT *,
    date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6 / 60 AS trip_duration_minutes,
    trip_distance / (date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6 / 60 / 60) AS raw_speed,
    COALESCE(tip_amount > 0 AND NOT isnan(tip_amount), false) AS is_tipped
  FROM cleaned
),
prep AS (
  SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
    COALESCE(passenger_count, 1) AS passenger_count, trip_distance, ratecodeid,
    COALESCE(store_and_fwd_flag, 'N') AS store_and_fwd_flag, pulocationid, dolocationid, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0.0 ELSE congestion_surcharge END AS congestion_surcharge,
    CASE WHEN airport_fee IS NULL OR isnan(airport_fee) THEN 0.0 ELSE airport_fee END AS airport_fee,
    cbd_congestion_fee, source_file, source_row, year, month, trip_duration_minutes,
    CASE WHEN raw_speed > 120 THEN 120.0 WHEN raw_speed < 0 THEN 0.0 ELSE raw_speed END AS avg_speed_mph,
    is_tipped, raw_speed
  FROM metered
  WHERE trip_distance <= 1000
    AND fare_amount <= 10000 AND NOT isnan(fare_amount)
    AND total_amount <= 10000 AND NOT isnan(total_amount)
    AND trip_duration_minutes BETWEEN 1 AND 300
    AND fare_amount >= 0 AND total_amount >= 0
    AND tip_amount >= 0 AND NOT isnan(tip_amount)
    AND tolls_amount >= 0 AND NOT isnan(tolls_amount)
    AND extra >= 0 AND NOT isnan(extra)
),
fact_lines AS (
  SELECT * FROM prep WHERE ratecodeid BETWEEN 1 AND 6
)
