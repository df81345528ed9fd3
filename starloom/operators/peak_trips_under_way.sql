-- with: prepared
, trips AS (SELECT tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e FROM fact_lines),
days AS (
  SELECT DISTINCT CAST(d AS DATE) AS trip_date
  FROM (SELECT unnest(generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS d FROM trips)
),
moments AS (
  SELECT DISTINCT CAST(s AS DATE) AS trip_date, s AS moment FROM trips
  UNION SELECT trip_date, CAST(trip_date AS TIMESTAMP) FROM days
),
counted AS (
  SELECT m.trip_date, m.moment, count(*) AS n FROM moments m JOIN trips t ON t.s <= m.moment AND t.e > m.moment
  GROUP BY ALL
)
SELECT trip_date, n AS peak_trips, moment AS peak_at
FROM counted QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY n DESC, moment) = 1
