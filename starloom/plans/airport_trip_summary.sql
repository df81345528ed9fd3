-- with: prepared, zones, star
SELECT load_year, load_month, count(*) AS trips,
  count(*) FILTER (WHERE ratecode_id IN (2, 3) OR airport_fee > 0) AS airport_trips,
  count(*) FILTER (WHERE ratecode_id IN (2, 3) OR airport_fee > 0) / count(*) AS airport_share,
  CAST(COALESCE(sum(total_amount) FILTER (WHERE ratecode_id IN (2, 3) OR airport_fee > 0), 0) AS DECIMAL(18,2)) AS airport_revenue
FROM facts GROUP BY load_year, load_month
