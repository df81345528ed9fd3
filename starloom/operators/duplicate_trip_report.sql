-- with: prepared
SELECT m.f AS first_source_file, m.r AS first_source_row, copies FROM (
  SELECT min(struct_pack(f := source_file, r := source_row)) AS m, count(*) AS copies
  FROM trip_records
  GROUP BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
    store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee
  HAVING count(*) >= 2
)
