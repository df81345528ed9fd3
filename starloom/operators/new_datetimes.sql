-- with: prepared
, lp AS (SELECT max(year * 100 + month) AS p FROM lines),
stamps AS (SELECT tpep_pickup_datetime AS t, year * 100 + month AS p FROM prep UNION ALL SELECT tpep_dropoff_datetime, year * 100 + month FROM prep),
cand AS (SELECT DISTINCT t FROM stamps WHERE p = (SELECT p FROM lp)),
seen AS (SELECT DISTINCT t FROM stamps WHERE p < (SELECT p FROM lp))
SELECT t AS full_datetime,
  CAST(minute(t) AS SMALLINT) AS minute, CAST(hour(t) AS SMALLINT) AS hour, CAST(day(t) AS SMALLINT) AS day,
  CAST(month(t) AS SMALLINT) AS month, CAST(year(t) AS SMALLINT) AS year, CAST(isodow(t) - 1 AS SMALLINT) AS weekday,
  dayname(t) AS weekday_name, isodow(t) >= 6 AS is_weekend,
  CASE WHEN hour(t) BETWEEN 5 AND 11 THEN 'Morning' WHEN hour(t) BETWEEN 12 AND 16 THEN 'Afternoon'
       WHEN hour(t) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_of_day
FROM cand WHERE t NOT IN (SELECT t FROM seen)
