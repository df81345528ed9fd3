-- with: prepared
SELECT year, month, count(DISTINCT source_file) AS file_count, count(*) AS line_count
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM period_ledger p WHERE p.year = l.year AND p.month = l.month)
GROUP BY year, month
