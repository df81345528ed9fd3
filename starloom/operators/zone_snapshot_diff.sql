-- with: zones
, pubs AS (SELECT DISTINCT published_on FROM zone_snapshots),
o AS (SELECT * FROM zone_lines WHERE published_on = (SELECT max(published_on) FROM pubs WHERE published_on < (SELECT max(published_on) FROM pubs))),
n AS (SELECT * FROM zone_lines WHERE published_on = (SELECT max(published_on) FROM pubs))
SELECT COALESCE(o.location_id, n.location_id) AS location_id,
  CASE WHEN o.location_id IS NULL THEN 'added' WHEN n.location_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.borough AS old_borough, o.zone AS old_zone, o.service_zone AS old_service_zone,
  n.borough AS new_borough, n.zone AS new_zone, n.service_zone AS new_service_zone
FROM o FULL JOIN n ON o.location_id = n.location_id
WHERE o.location_id IS NULL OR n.location_id IS NULL
  OR o.borough IS DISTINCT FROM n.borough OR o.zone IS DISTINCT FROM n.zone OR o.service_zone IS DISTINCT FROM n.service_zone
