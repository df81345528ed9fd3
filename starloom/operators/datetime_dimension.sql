-- with: prepared
SELECT epoch_us(full_datetime) AS datetime_id, full_datetime,
  CAST(minute(full_datetime) AS SMALLINT) AS minute, CAST(hour(full_datetime) AS SMALLINT) AS hour,
  CAST(day(full_datetime) AS SMALLINT) AS day, CAST(month(full_datetime) AS SMALLINT) AS month,
  CAST(year(full_datetime) AS SMALLINT) AS year, CAST(isodow(full_datetime) - 1 AS SMALLINT) AS weekday,
  dayname(full_datetime) AS weekday_name, isodow(full_datetime) >= 6 AS is_weekend,
  CASE WHEN hour(full_datetime) BETWEEN 5 AND 11 THEN 'Morning'
       WHEN hour(full_datetime) BETWEEN 12 AND 16 THEN 'Afternoon'
       WHEN hour(full_datetime) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_of_day
FROM (SELECT tpep_pickup_datetime AS full_datetime FROM prep UNION SELECT tpep_dropoff_datetime FROM prep)
