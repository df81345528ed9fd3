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
SELECT s.location_id,
  CASE WHEN c.location_sk IS NULL THEN 'new'
       WHEN s.borough IS NOT DISTINCT FROM c.borough AND s.zone IS NOT DISTINCT FROM c.zone
         AND s.service_zone IS NOT DISTINCT FROM c.service_zone THEN 'unchanged'
       ELSE 'changed' END AS change,
  c.location_sk AS current_sk
FROM stage s LEFT JOIN cur c USING (location_id)
