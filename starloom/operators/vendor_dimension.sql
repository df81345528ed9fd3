-- with: prepared
SELECT DISTINCT CAST(vendorid AS SMALLINT) AS vendor_id,
  CASE vendorid WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone' ELSE 'Unknown' END AS vendor_name
FROM prep
