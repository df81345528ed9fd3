-- with: prepared, zones, star
, g AS (SELECT pickup_borough, load_year, load_month, count(*) AS trips, load_year * 12 + load_month AS pn FROM fx GROUP BY ALL)
SELECT a.pickup_borough, a.load_year, a.load_month, a.trips, b.trips AS prev_trips,
  (a.trips - b.trips)::DOUBLE / b.trips AS growth
FROM g a LEFT JOIN g b ON b.pickup_borough = a.pickup_borough AND b.pn = a.pn - 1
