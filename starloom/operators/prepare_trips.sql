-- with: prepared
SELECT * EXCLUDE (year, month, raw_speed) FROM prep
