zone_variants AS (
  SELECT DISTINCT published_on, locationid AS location_id,
    CASE WHEN borough IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE borough END AS borough,
    CASE WHEN zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE zone END AS zone,
    CASE WHEN service_zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE service_zone END AS service_zone
  FROM zone_snapshots WHERE locationid IS NOT NULL
),
zone_lines AS (
  SELECT * FROM zone_variants QUALIFY row_number() OVER (PARTITION BY published_on, location_id
    ORDER BY borough DESC NULLS LAST, zone DESC NULLS LAST, service_zone DESC NULLS LAST) = 1
)
