-- with: prepared
SELECT * EXCLUDE (year, month) FROM cleaned
