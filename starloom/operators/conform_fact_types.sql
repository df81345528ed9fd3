-- with: prepared
SELECT source_file, source_row,
  CAST(payment_type AS SMALLINT) AS payment_type_id, CAST(vendorid AS SMALLINT) AS vendor_id,
  CAST(ratecodeid AS SMALLINT) AS ratecode_id, CAST(passenger_count AS SMALLINT) AS passenger_count,
  CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(6,2)) AS trip_distance,
  CAST(CAST(trip_duration_minutes AS VARCHAR) AS DECIMAL(6,2)) AS trip_duration_minutes,
  CAST(CAST(avg_speed_mph AS VARCHAR) AS DECIMAL(6,2)) AS avg_speed_mph,
  CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(8,2)) AS fare_amount,
  CAST(CAST(extra AS VARCHAR) AS DECIMAL(8,2)) AS extra,
  CAST(CAST(mta_tax AS VARCHAR) AS DECIMAL(8,2)) AS mta_tax,
  CAST(CAST(tip_amount AS VARCHAR) AS DECIMAL(8,2)) AS tip_amount,
  CAST(CAST(tolls_amount AS VARCHAR) AS DECIMAL(8,2)) AS tolls_amount,
  CAST(CAST(improvement_surcharge AS VARCHAR) AS DECIMAL(8,2)) AS improvement_surcharge,
  CAST(CAST(congestion_surcharge AS VARCHAR) AS DECIMAL(8,2)) AS congestion_surcharge,
  CAST(CAST(airport_fee AS VARCHAR) AS DECIMAL(8,2)) AS airport_fee,
  CAST(CAST(cbd_congestion_fee AS VARCHAR) AS DECIMAL(8,2)) AS cbd_congestion_fee,
  CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(8,2)) AS total_amount,
  is_tipped, store_and_fwd_flag
FROM fact_lines
