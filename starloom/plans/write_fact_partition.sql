-- with: prepared, zones, star
SELECT load_year, load_month, count(*) AS fact_count FROM facts GROUP BY load_year, load_month
