-- with: prepared
, reasons AS (
  SELECT source_file, source_row,
    CASE
      WHEN NOT COALESCE(trip_distance > 0 AND NOT isnan(trip_distance), false) THEN 'distance_not_positive'
      WHEN NOT COALESCE(tpep_dropoff_datetime > tpep_pickup_datetime, false) THEN 'dropoff_not_after_pickup'
      WHEN NOT COALESCE(trip_distance <= 1000, false) THEN 'distance_over_1000'
      WHEN NOT COALESCE(fare_amount <= 10000 AND NOT isnan(fare_amount), false) THEN 'fare_over_10000'
      WHEN NOT COALESCE(total_amount <= 10000 AND NOT isnan(total_amount), false) THEN 'total_over_10000'
      WHEN NOT COALESCE(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6 / 60 BETWEEN 1 AND 300, false) THEN 'duration_out_of_range'
      WHEN NOT COALESCE(fare_amount >= 0 AND total_amount >= 0 AND tip_amount >= 0 AND NOT isnan(tip_amount)
        AND tolls_amount >= 0 AND NOT isnan(tolls_amount) AND extra >= 0 AND NOT isnan(extra), false) THEN 'negative_money'
      WHEN NOT COALESCE(ratecodeid BETWEEN 1 AND 6, false) THEN 'ratecode_not_1_to_6'
    END AS reason
  FROM lines
)
SELECT * FROM reasons WHERE reason IS NOT NULL
