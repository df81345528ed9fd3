-- with: prepared, zones
, lp AS (SELECT max(year * 100 + month) AS p FROM lines),
pub AS (SELECT max(published_on) AS d FROM zone_snapshots WHERE published_on <= (SELECT make_date(CAST(p // 100 AS INTEGER), CAST(p % 100 AS INTEGER), 1) FROM lp)),
ids AS (
  SELECT pulocationid AS location_id FROM prep WHERE year * 100 + month = (SELECT p FROM lp)
  UNION SELECT dolocationid FROM prep WHERE year * 100 + month = (SELECT p FROM lp)
),
stage AS (
  SELECT ids.location_id, COALESCE(z.borough, 'Unknown') AS borough, COALESCE(z.zone, 'Unknown') AS zone,
    COALESCE(z.service_zone, 'Unknown') AS service_zone
  FROM ids LEFT JOIN zone_lines z ON z.location_id = ids.location_id AND z.published_on = (SELECT d FROM pub)
),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY valid_from DESC, location_sk DESC) AS rn
    FROM location_versions WHERE valid_to IS NULL) WHERE rn = 1
)
, period AS (SELECT * FROM prep WHERE year * 100 + month = (SELECT p FROM lp)),
mapped AS (
  SELECT cp.location_sk AS pu_sk, cd.location_sk AS do_sk
  FROM period LEFT JOIN cur cp ON cp.location_id = period.pulocationid LEFT JOIN cur cd ON cd.location_id = period.dolocationid
)
SELECT CAST((SELECT p FROM lp) // 100 AS INTEGER) AS year, CAST((SELECT p FROM lp) % 100 AS INTEGER) AS month,
  0::BIGINT AS null_pickup_datetime, 0::BIGINT AS null_dropoff_datetime,
  count(*) FILTER (WHERE pu_sk IS NULL) AS null_pickup_location, count(*) FILTER (WHERE do_sk IS NULL) AS null_dropoff_location,
  count(*) FILTER (WHERE pu_sk IS NULL OR do_sk IS NULL) = 0 AS ok
FROM mapped
