WITH v AS (
  SELECT location_id, valid_from, valid_to, is_current,
    lead(valid_from) OVER (PARTITION BY location_id ORDER BY valid_from, location_sk) AS next_from,
    count(*) OVER (PARTITION BY location_id) AS versions,
    count(*) FILTER (WHERE valid_to IS NULL) OVER (PARTITION BY location_id) AS open_versions
  FROM location_versions
),
p AS (
  SELECT location_id, versions, 'several_open_versions' AS problem FROM v WHERE open_versions > 1
  UNION ALL SELECT location_id, versions, 'gap' FROM v WHERE valid_to < next_from
  UNION ALL SELECT location_id, versions, 'overlap' FROM v WHERE valid_to > next_from
  UNION ALL SELECT location_id, versions, 'flag_mismatch' FROM v WHERE is_current IS DISTINCT FROM (valid_to IS NULL)
  UNION ALL SELECT location_id, versions, 'inverted_interval' FROM v WHERE valid_to <= valid_from
)
SELECT DISTINCT location_id, problem, versions FROM p
