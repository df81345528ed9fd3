-- with: prepared, zones, star
SELECT f.trip_id, f.load_year, f.load_month, f.vendor_id, v.vendor_name,
  dp.full_datetime AS pickup_datetime, dd.full_datetime AS dropoff_datetime,
  dp.hour AS pickup_hour, dp.weekday_name AS pickup_weekday_name, dp.is_weekend AS pickup_is_weekend, dp.time_of_day AS pickup_time_of_day,
  lp.location_id AS pickup_location_id, lp.borough AS pickup_borough, lp.zone AS pickup_zone, lp.service_zone AS pickup_service_zone,
  ld.location_id AS dropoff_location_id, ld.borough AS dropoff_borough, ld.zone AS dropoff_zone, ld.service_zone AS dropoff_service_zone,
  f.ratecode_id, r.rate_description, f.payment_type_id, p.payment_description, f.passenger_count,
  f.trip_distance, f.trip_duration_minutes, f.avg_speed_mph, f.fare_amount, f.extra, f.mta_tax, f.tip_amount, f.tolls_amount,
  f.improvement_surcharge, f.congestion_surcharge, f.airport_fee, f.cbd_congestion_fee, f.total_amount, f.is_tipped, f.store_and_fwd_flag
FROM facts f
JOIN datetime_dim dp ON dp.datetime_id = f.pickup_datetime_id
JOIN datetime_dim dd ON dd.datetime_id = f.dropoff_datetime_id
JOIN location_dim lp ON lp.location_sk = f.pickup_location_sk
JOIN location_dim ld ON ld.location_sk = f.dropoff_location_sk
LEFT JOIN vendor_dim v ON v.vendor_id = f.vendor_id
LEFT JOIN payment_dim p ON p.payment_type_id = f.payment_type_id
LEFT JOIN ratecode_dim r ON r.ratecode_id = f.ratecode_id
