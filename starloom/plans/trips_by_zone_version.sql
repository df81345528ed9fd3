-- with: prepared, zones, star
SELECT pickup_location_id AS location_id, pickup_valid_from AS valid_from, pickup_zone AS zone, count(*) AS trips,
  CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
FROM fx GROUP BY pickup_location_sk, pickup_location_id, pickup_valid_from, pickup_zone
