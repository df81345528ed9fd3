SELECT source_file,
  CAST(regexp_extract(source_file, '(\d{4})-(\d{2})/[^/]*$', 1) AS INTEGER) AS year,
  CAST(regexp_extract(source_file, '(\d{4})-(\d{2})/[^/]*$', 2) AS INTEGER) AS month,
  count(*) AS line_count
FROM trip_records GROUP BY source_file
