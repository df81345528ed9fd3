-- with: prepared
SELECT year, month, count(*) AS fact_trips, count(*) FILTER (WHERE raw_speed > 120) AS capped_trips, max(raw_speed) AS max_raw_speed
FROM fact_lines GROUP BY year, month
