-- with: prepared, zones, star
SELECT f.vendor_id, load_year, load_month, v.vendor_name, count(*) AS trips,
  CAST(sum(fare_amount) AS DECIMAL(18,2)) AS fare_revenue, CAST(sum(tip_amount) AS DECIMAL(18,2)) AS tip_revenue,
  CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_revenue
FROM facts f LEFT JOIN vendor_dim v USING (vendor_id) GROUP BY f.vendor_id, load_year, load_month, v.vendor_name
