WITH v AS (
  SELECT location_id, valid_from AS changed_at, borough, zone, service_zone,
    lag(borough) OVER w AS ob, lag(zone) OVER w AS oz, lag(service_zone) OVER w AS os,
    row_number() OVER w AS rn
  FROM location_versions WINDOW w AS (PARTITION BY location_id ORDER BY valid_from, location_sk)
)
SELECT location_id, changed_at, 'borough' AS attribute, ob AS old_value, borough AS new_value FROM v WHERE rn > 1 AND ob IS DISTINCT FROM borough
UNION ALL SELECT location_id, changed_at, 'zone', oz, zone FROM v WHERE rn > 1 AND oz IS DISTINCT FROM zone
UNION ALL SELECT location_id, changed_at, 'service_zone', os, service_zone FROM v WHERE rn > 1 AND os IS DISTINCT FROM service_zone
