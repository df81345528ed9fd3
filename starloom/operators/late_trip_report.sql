-- with: prepared
SELECT year, month, count(*) AS line_count,
  count(*) FILTER (WHERE tpep_pickup_datetime < make_timestamp(year, month, 1, 0, 0, 0)) AS before_period,
  count(*) FILTER (WHERE tpep_pickup_datetime >= make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH) AS after_period
FROM lines GROUP BY year, month
