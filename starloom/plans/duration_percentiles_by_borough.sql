-- with: prepared, zones, star
, r AS (
  SELECT pickup_borough, trip_duration_minutes AS d,
    row_number() OVER (PARTITION BY pickup_borough ORDER BY trip_duration_minutes) AS rn,
    count(*) OVER (PARTITION BY pickup_borough) AS n
  FROM fx
)
SELECT pickup_borough, max(n) AS trips, min(d) FILTER (WHERE rn * 2 >= n) AS p50, min(d) FILTER (WHERE rn * 10 >= 9 * n) AS p90
FROM r GROUP BY pickup_borough
