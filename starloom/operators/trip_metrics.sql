-- with: prepared
SELECT source_file, source_row, trip_duration_minutes,
  CASE WHEN raw_speed > 120 THEN 120.0 WHEN raw_speed < 0 THEN 0.0 ELSE raw_speed END AS avg_speed_mph, is_tipped
FROM metered
