-- with: prepared
, lp AS (SELECT max(year * 100 + month) AS p FROM lines)
SELECT DISTINCT CAST(vendorid AS SMALLINT) AS vendor_id,
  CASE vendorid WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone' ELSE 'Unknown' END AS vendor_name
FROM prep
WHERE year * 100 + month = (SELECT p FROM lp)
  AND vendorid NOT IN (SELECT vendorid FROM prep WHERE year * 100 + month < (SELECT p FROM lp))
