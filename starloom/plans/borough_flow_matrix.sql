-- with: prepared, zones, star
SELECT pickup_borough, dropoff_borough, count(*) AS trips, avg(trip_distance)::DOUBLE AS avg_distance,
  CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
FROM fx GROUP BY pickup_borough, dropoff_borough
