-- with: prepared, zones, star
SELECT pickup_borough, time_of_day, count(*) AS trips, count(*) FILTER (WHERE is_tipped) AS tipped_trips,
  count(*) FILTER (WHERE is_tipped) / count(*) AS tipped_share, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
FROM fx GROUP BY pickup_borough, time_of_day
