-- with: prepared, zones, star
, daily AS (
  SELECT pickup_date, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue FROM fx GROUP BY pickup_date
)
SELECT a.pickup_date, a.trips, a.revenue,
  (SELECT sum(b.revenue)::DOUBLE FROM daily b WHERE b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date) / 7 AS revenue_7d_avg
FROM daily a
