-- with: prepared
, raw AS (SELECT year, month, count(*) AS raw_lines FROM lines GROUP BY ALL),
c AS (SELECT year, month, count(*) AS clean_lines FROM cleaned GROUP BY ALL),
p AS (SELECT year, month, count(*) AS prepared_lines, count(*) FILTER (WHERE ratecodeid BETWEEN 1 AND 6) AS fact_lines FROM prep GROUP BY ALL)
SELECT raw.year, raw.month, raw_lines, COALESCE(clean_lines, 0) AS clean_lines, COALESCE(prepared_lines, 0) AS prepared_lines,
  COALESCE(fact_lines, 0) AS fact_lines
FROM raw LEFT JOIN c USING (year, month) LEFT JOIN p USING (year, month)
