-- with: prepared, zones, star
, ledger AS (
  SELECT year, month, loaded_at FROM period_ledger
  UNION ALL SELECT year, month, make_timestamp(year, month, 1, 2, 0, 0) + INTERVAL 1 MONTH FROM periods
),
pk AS (
  SELECT 'vendor_dim' AS table_name, 'pk' AS constraint_name, (SELECT COALESCE(sum(n) FILTER (WHERE n > 1 OR k IS NULL), 0) FROM (SELECT vendor_id AS k, count(*) AS n FROM vendor_dim GROUP BY 1)) AS violations
  UNION ALL SELECT 'payment_dim', 'pk', (SELECT COALESCE(sum(n) FILTER (WHERE n > 1 OR k IS NULL), 0) FROM (SELECT payment_type_id AS k, count(*) AS n FROM payment_dim GROUP BY 1))
  UNION ALL SELECT 'ratecode_dim', 'pk', (SELECT COALESCE(sum(n) FILTER (WHERE n > 1 OR k IS NULL), 0) FROM (SELECT ratecode_id AS k, count(*) AS n FROM ratecode_dim GROUP BY 1))
  UNION ALL SELECT 'location_dim', 'pk', (SELECT COALESCE(sum(n) FILTER (WHERE n > 1 OR k IS NULL), 0) FROM (SELECT location_sk AS k, count(*) AS n FROM location_dim GROUP BY 1))
  UNION ALL SELECT 'datetime_dim', 'pk', (SELECT COALESCE(sum(n) FILTER (WHERE n > 1 OR k IS NULL), 0) FROM (SELECT datetime_id AS k, count(*) AS n FROM datetime_dim GROUP BY 1))
  UNION ALL SELECT 'trips_fact', 'pk', (SELECT COALESCE(sum(n) FILTER (WHERE n > 1 OR k IS NULL), 0) FROM (SELECT trip_id AS k, count(*) AS n FROM facts GROUP BY 1))
  UNION ALL SELECT 'etl_metadata', 'pk', (SELECT COALESCE(sum(n) FILTER (WHERE n > 1 OR y IS NULL OR m IS NULL), 0) FROM (SELECT year AS y, month AS m, count(*) AS n FROM ledger GROUP BY 1, 2))
  UNION ALL SELECT 'datetime_dim', 'unique_full_datetime', (SELECT COALESCE(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT full_datetime, count(*) AS n FROM datetime_dim WHERE full_datetime IS NOT NULL GROUP BY 1))
  UNION ALL SELECT 'location_dim', 'not_null_location_id', (SELECT count(*) FILTER (WHERE location_id IS NULL) FROM location_dim)
  UNION ALL SELECT 'location_dim', 'not_null_valid_from', (SELECT count(*) FILTER (WHERE valid_from IS NULL) FROM location_dim)
  UNION ALL SELECT 'etl_metadata', 'not_null_loaded_at', (SELECT count(*) FILTER (WHERE loaded_at IS NULL) FROM ledger)
  UNION ALL SELECT 'trips_fact', 'fk_pickup_datetime_id', (SELECT count(*) FROM facts f WHERE pickup_datetime_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM datetime_dim d WHERE d.datetime_id = f.pickup_datetime_id))
  UNION ALL SELECT 'trips_fact', 'fk_dropoff_datetime_id', (SELECT count(*) FROM facts f WHERE dropoff_datetime_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM datetime_dim d WHERE d.datetime_id = f.dropoff_datetime_id))
  UNION ALL SELECT 'trips_fact', 'fk_pickup_location_sk', (SELECT count(*) FROM facts f WHERE pickup_location_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM location_dim d WHERE d.location_sk = f.pickup_location_sk))
  UNION ALL SELECT 'trips_fact', 'fk_dropoff_location_sk', (SELECT count(*) FROM facts f WHERE dropoff_location_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM location_dim d WHERE d.location_sk = f.dropoff_location_sk))
  UNION ALL SELECT 'trips_fact', 'fk_payment_type_id', (SELECT count(*) FROM facts f WHERE payment_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment_dim d WHERE d.payment_type_id = f.payment_type_id))
  UNION ALL SELECT 'trips_fact', 'fk_vendor_id', (SELECT count(*) FROM facts f WHERE vendor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vendor_dim d WHERE d.vendor_id = f.vendor_id))
  UNION ALL SELECT 'trips_fact', 'fk_ratecode_id', (SELECT count(*) FROM facts f WHERE ratecode_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ratecode_dim d WHERE d.ratecode_id = f.ratecode_id))
)
SELECT table_name, constraint_name, CAST(violations AS BIGINT) AS violations FROM pk
