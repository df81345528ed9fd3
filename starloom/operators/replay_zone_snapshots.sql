-- with: zones
, st AS (
  SELECT location_id, CAST(published_on AS TIMESTAMP) AS t, COALESCE(borough, 'Unknown') AS borough,
    COALESCE(zone, 'Unknown') AS zone, COALESCE(service_zone, 'Unknown') AS service_zone
  FROM zone_lines
),
fl AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR borough IS DISTINCT FROM lag(borough) OVER w
    OR zone IS DISTINCT FROM lag(zone) OVER w OR service_zone IS DISTINCT FROM lag(service_zone) OVER w THEN 1 ELSE 0 END AS opens
  FROM st WINDOW w AS (PARTITION BY location_id ORDER BY t)
),
vs AS (SELECT *, sum(opens) OVER (PARTITION BY location_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS version FROM fl)
SELECT CAST(location_id AS BIGINT) * 1000000 + version AS location_sk, location_id, borough, zone, service_zone, t AS valid_from,
  lead(t) OVER (PARTITION BY location_id ORDER BY t) AS valid_to, lead(t) OVER (PARTITION BY location_id ORDER BY t) IS NULL AS is_current
FROM vs WHERE opens = 1
