SELECT location_sk, location_id, borough, zone, service_zone, valid_from,
  lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM location_versions
WINDOW w AS (PARTITION BY location_id ORDER BY valid_from, location_sk)
