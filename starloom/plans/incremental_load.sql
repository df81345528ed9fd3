-- with: prepared, zones, star
SELECT * FROM facts
