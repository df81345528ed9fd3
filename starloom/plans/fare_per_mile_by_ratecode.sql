-- with: prepared, zones, star
SELECT f.ratecode_id, r.rate_description, count(*) AS trips, CAST(sum(trip_distance) AS DECIMAL(18,2)) AS total_distance,
  CAST(sum(fare_amount) AS DECIMAL(18,2)) AS total_fare, sum(fare_amount)::DOUBLE / sum(trip_distance)::DOUBLE AS fare_per_mile
FROM facts f LEFT JOIN ratecode_dim r USING (ratecode_id) GROUP BY f.ratecode_id, r.rate_description
