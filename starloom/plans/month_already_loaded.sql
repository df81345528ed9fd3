-- with: prepared
, lp AS (SELECT max(year * 100 + month) AS p FROM lines)
SELECT CAST(p // 100 AS INTEGER) AS year, CAST(p % 100 AS INTEGER) AS month,
  EXISTS (SELECT 1 FROM period_ledger WHERE year = p // 100 AND month = p % 100) AS already_loaded
FROM lp
