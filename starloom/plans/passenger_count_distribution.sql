-- with: prepared, zones, star
SELECT load_year, load_month, passenger_count, count(*) AS trips,
  count(*) / sum(count(*)) OVER (PARTITION BY load_year, load_month) AS share
FROM facts GROUP BY load_year, load_month, passenger_count
