-- with: zones
SELECT location_id, borough, zone, service_zone FROM zone_lines
WHERE published_on = (SELECT max(published_on) FROM zone_snapshots)
