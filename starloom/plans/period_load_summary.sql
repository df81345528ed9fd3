-- with: prepared, zones, star
, f AS (SELECT load_year AS year, load_month AS month, count(*) AS fact_rows, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue FROM facts GROUP BY ALL),
ts AS (
  SELECT p // 100 AS year, p % 100 AS month, count(*) AS new_datetimes FROM (
    SELECT t, min(year * 100 + month) AS p FROM (
      SELECT tpep_pickup_datetime AS t, year, month FROM pprep UNION ALL SELECT tpep_dropoff_datetime, year, month FROM pprep)
    GROUP BY t) GROUP BY ALL
),
v AS (
  SELECT p // 100 AS year, p % 100 AS month, count(*) AS new_vendors FROM (
    SELECT vendorid, min(year * 100 + month) AS p FROM pprep GROUP BY vendorid) GROUP BY ALL
),
lv AS (
  SELECT year(valid_from - INTERVAL 1 MONTH) AS year, month(valid_from - INTERVAL 1 MONTH) AS month, count(*) AS location_versions_opened
  FROM location_dim GROUP BY ALL
)
SELECT p.year, p.month, COALESCE(fact_rows, 0) AS fact_rows, COALESCE(revenue, 0) AS revenue,
  COALESCE(new_datetimes, 0) AS new_datetimes, COALESCE(new_vendors, 0) AS new_vendors,
  COALESCE(location_versions_opened, 0) AS location_versions_opened
FROM periods p LEFT JOIN f USING (year, month) LEFT JOIN ts USING (year, month) LEFT JOIN v USING (year, month)
LEFT JOIN lv USING (year, month)
