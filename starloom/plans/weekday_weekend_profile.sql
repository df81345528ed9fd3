-- with: prepared, zones, star
SELECT is_weekend, time_of_day, count(*) AS trips, avg(trip_duration_minutes)::DOUBLE AS avg_duration,
  avg(trip_distance)::DOUBLE AS avg_distance, avg(total_amount)::DOUBLE AS avg_total
FROM fx GROUP BY is_weekend, time_of_day
