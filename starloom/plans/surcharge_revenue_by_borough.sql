-- with: prepared, zones, star
SELECT pickup_borough, load_year, load_month, count(*) AS trips,
  CAST(COALESCE(sum(congestion_surcharge), 0) AS DECIMAL(18,2)) AS congestion_total,
  CAST(COALESCE(sum(cbd_congestion_fee), 0) AS DECIMAL(18,2)) AS cbd_total,
  CAST(COALESCE(sum(airport_fee), 0) AS DECIMAL(18,2)) AS airport_total
FROM fx GROUP BY pickup_borough, load_year, load_month
