-- with: prepared
SELECT * EXCLUDE (year, month) FROM lines WHERE year * 100 + month = (SELECT max(year * 100 + month) FROM lines)
