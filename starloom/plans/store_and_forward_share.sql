-- with: prepared, zones, star
SELECT f.vendor_id, v.vendor_name, count(*) AS trips, count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS stored_trips,
  count(*) FILTER (WHERE store_and_fwd_flag = 'Y') / count(*) AS stored_share
FROM facts f LEFT JOIN vendor_dim v USING (vendor_id) GROUP BY f.vendor_id, v.vendor_name
