-- with: prepared
, lp AS (SELECT CAST(max(year * 100 + month) // 100 AS INTEGER) AS y, CAST(max(year * 100 + month) % 100 AS INTEGER) AS m FROM lines)
SELECT year, month, loaded_at FROM period_ledger
UNION ALL
SELECT y, m, make_timestamp(y, m, 1, 2, 0, 0) + INTERVAL 1 MONTH FROM lp
WHERE NOT EXISTS (SELECT 1 FROM period_ledger WHERE year = y AND month = m)
