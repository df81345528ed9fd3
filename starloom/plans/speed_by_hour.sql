-- with: prepared, zones, star
SELECT hour, count(*) AS trips, avg(avg_speed_mph)::DOUBLE AS avg_speed, count(*) FILTER (WHERE avg_speed_mph = 120.00) AS capped_trips
FROM fx GROUP BY hour
