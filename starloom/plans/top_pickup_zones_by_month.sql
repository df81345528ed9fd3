-- with: prepared, zones, star
SELECT load_year, load_month, rank, location_id, zone, trips FROM (
  SELECT load_year, load_month, pickup_location_id AS location_id, max(pickup_zone) AS zone, count(*) AS trips,
    CAST(row_number() OVER (PARTITION BY load_year, load_month ORDER BY count(*) DESC, pickup_location_id) AS INTEGER) AS rank
  FROM fx GROUP BY load_year, load_month, pickup_location_id
) WHERE rank <= 10
