periods AS (
  SELECT DISTINCT l.year, l.month FROM lines l
  WHERE NOT EXISTS (SELECT 1 FROM period_ledger p WHERE p.year = l.year AND p.month = l.month)
),
period_params AS (
  SELECT year, month,
    make_timestamp(year, month, 1, 2, 0, 0) + INTERVAL 1 MONTH AS t,
    (SELECT max(z.published_on) FROM zone_snapshots z WHERE z.published_on <= make_date(year, month, 1)) AS pub
  FROM periods
),
pprep AS (
  SELECT p.* FROM prep p JOIN periods USING (year, month)
),
observed AS (
  SELECT DISTINCT year, month, pulocationid AS location_id FROM pprep
  UNION
  SELECT DISTINCT year, month, dolocationid AS location_id FROM pprep
),
stage AS (
  SELECT o.year, o.month, o.location_id, pp.t,
    COALESCE(z.borough, 'Unknown') AS borough, COALESCE(z.zone, 'Unknown') AS zone,
    COALESCE(z.service_zone, 'Unknown') AS service_zone
  FROM observed o JOIN period_params pp USING (year, month)
  LEFT JOIN zone_lines z ON z.published_on = pp.pub AND z.location_id = o.location_id
),
flagged AS (
  SELECT *,
    CASE WHEN lag(t) OVER w IS NULL
      OR borough IS DISTINCT FROM lag(borough) OVER w
      OR zone IS DISTINCT FROM lag(zone) OVER w
      OR service_zone IS DISTINCT FROM lag(service_zone) OVER w THEN 1 ELSE 0 END AS opens
  FROM stage WINDOW w AS (PARTITION BY location_id ORDER BY t)
),
versioned AS (
  SELECT *, sum(opens) OVER (PARTITION BY location_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS version FROM flagged
),
location_dim AS (
  SELECT CAST(location_id AS BIGINT) * 1000000 + version AS location_sk, location_id, borough, zone, service_zone,
    t AS valid_from, lead(t) OVER (PARTITION BY location_id ORDER BY t) AS valid_to,
    lead(t) OVER (PARTITION BY location_id ORDER BY t) IS NULL AS is_current
  FROM versioned WHERE opens = 1
),
offsets AS (
  SELECT source_file,
    COALESCE(sum(sz) OVER (PARTITION BY year, month ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM (SELECT year, month, source_file, max(source_row) + 1 AS sz FROM lines GROUP BY year, month, source_file)
),
facts AS (
  SELECT
    CAST(p.year * 100 + p.month AS BIGINT) * 1000000000000 + o.off + p.source_row AS trip_id,
    epoch_us(p.tpep_pickup_datetime) AS pickup_datetime_id,
    epoch_us(p.tpep_dropoff_datetime) AS dropoff_datetime_id,
    CAST(p.pulocationid AS BIGINT) * 1000000 + vp.version AS pickup_location_sk,
    CAST(p.dolocationid AS BIGINT) * 1000000 + vd.version AS dropoff_location_sk,
    CAST(p.payment_type AS SMALLINT) AS payment_type_id,
    CAST(p.vendorid AS SMALLINT) AS vendor_id,
    CAST(p.ratecodeid AS SMALLINT) AS ratecode_id,
    CAST(p.passenger_count AS SMALLINT) AS passenger_count,
    CAST(CAST(p.trip_distance AS VARCHAR) AS DECIMAL(6,2)) AS trip_distance,
    CAST(CAST(p.trip_duration_minutes AS VARCHAR) AS DECIMAL(6,2)) AS trip_duration_minutes,
    CAST(CAST(p.avg_speed_mph AS VARCHAR) AS DECIMAL(6,2)) AS avg_speed_mph,
    CAST(CAST(p.fare_amount AS VARCHAR) AS DECIMAL(8,2)) AS fare_amount,
    CAST(CAST(p.extra AS VARCHAR) AS DECIMAL(8,2)) AS extra,
    CAST(CAST(p.mta_tax AS VARCHAR) AS DECIMAL(8,2)) AS mta_tax,
    CAST(CAST(p.tip_amount AS VARCHAR) AS DECIMAL(8,2)) AS tip_amount,
    CAST(CAST(p.tolls_amount AS VARCHAR) AS DECIMAL(8,2)) AS tolls_amount,
    CAST(CAST(p.improvement_surcharge AS VARCHAR) AS DECIMAL(8,2)) AS improvement_surcharge,
    CAST(CAST(p.congestion_surcharge AS VARCHAR) AS DECIMAL(8,2)) AS congestion_surcharge,
    CAST(CAST(p.airport_fee AS VARCHAR) AS DECIMAL(8,2)) AS airport_fee,
    CAST(CAST(p.cbd_congestion_fee AS VARCHAR) AS DECIMAL(8,2)) AS cbd_congestion_fee,
    CAST(CAST(p.total_amount AS VARCHAR) AS DECIMAL(8,2)) AS total_amount,
    p.is_tipped, p.store_and_fwd_flag,
    p.year AS load_year, p.month AS load_month
  FROM pprep p
  JOIN offsets o USING (source_file)
  JOIN versioned vp ON vp.year = p.year AND vp.month = p.month AND vp.location_id = p.pulocationid
  JOIN versioned vd ON vd.year = p.year AND vd.month = p.month AND vd.location_id = p.dolocationid
  WHERE p.ratecodeid BETWEEN 1 AND 6
),
datetime_dim AS (
  SELECT epoch_us(full_datetime) AS datetime_id, full_datetime,
    CAST(minute(full_datetime) AS SMALLINT) AS minute, CAST(hour(full_datetime) AS SMALLINT) AS hour,
    CAST(day(full_datetime) AS SMALLINT) AS day, CAST(month(full_datetime) AS SMALLINT) AS month,
    CAST(year(full_datetime) AS SMALLINT) AS year, CAST(isodow(full_datetime) - 1 AS SMALLINT) AS weekday,
    dayname(full_datetime) AS weekday_name, isodow(full_datetime) >= 6 AS is_weekend,
    CASE WHEN hour(full_datetime) BETWEEN 5 AND 11 THEN 'Morning'
         WHEN hour(full_datetime) BETWEEN 12 AND 16 THEN 'Afternoon'
         WHEN hour(full_datetime) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_of_day
  FROM (SELECT tpep_pickup_datetime AS full_datetime FROM pprep UNION SELECT tpep_dropoff_datetime FROM pprep)
),
vendor_dim AS (
  SELECT DISTINCT CAST(vendorid AS SMALLINT) AS vendor_id,
    CASE vendorid WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone' ELSE 'Unknown' END AS vendor_name
  FROM pprep
),
payment_dim AS (
  SELECT CAST(id AS SMALLINT) AS payment_type_id, d AS payment_description FROM (VALUES
    (0, 'Flex Fare trip'), (1, 'Credit Card'), (2, 'Cash'), (3, 'No Charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')) v(id, d)
),
ratecode_dim AS (
  SELECT CAST(id AS SMALLINT) AS ratecode_id, d AS rate_description FROM (VALUES
    (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'), (5, 'Negotiated fare'), (6, 'Group ride')) v(id, d)
),
fx AS (
  SELECT f.*, d.hour, d.weekday, d.is_weekend, d.time_of_day, make_date(d.year, d.month, d.day) AS pickup_date,
    lp.location_id AS pickup_location_id, lp.borough AS pickup_borough, lp.zone AS pickup_zone, lp.valid_from AS pickup_valid_from,
    ld.borough AS dropoff_borough
  FROM facts f
  JOIN datetime_dim d ON d.datetime_id = f.pickup_datetime_id
  JOIN location_dim lp ON lp.location_sk = f.pickup_location_sk
  JOIN location_dim ld ON ld.location_sk = f.dropoff_location_sk
)
