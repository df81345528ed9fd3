-- with: prepared, zones, star
SELECT pickup_location_id, weekday, hour, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
FROM fx GROUP BY pickup_location_id, weekday, hour
