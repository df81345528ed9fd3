-- with: prepared, zones, star
SELECT f.payment_type_id, p.payment_description, count(*) AS trips, count(*) FILTER (WHERE is_tipped) AS tipped_trips,
  count(*) FILTER (WHERE is_tipped) / count(*) AS tipped_share, CAST(sum(tip_amount) AS DECIMAL(18,2)) AS tip_total
FROM facts f LEFT JOIN payment_dim p USING (payment_type_id) GROUP BY f.payment_type_id, p.payment_description
