WITH sheet_rows AS (
    SELECT * REPLACE (if(isnan(tec), NULL, tec) AS tec),
           coalesce(list_sum([cell FOR cell IN cells IF NOT isnan(cell)]), 0) AS row_amount,
           len([cell FOR cell IN cells IF cell <> 0 AND NOT isnan(cell)]) AS funded_years
    FROM (SELECT *, [*COLUMNS('^fy')] AS cells FROM portfolio_legacy)
), codes AS (
    SELECT nullif(upper(regexp_replace(strip_accents(provinsi), '[^A-Za-z0-9]', '', 'g')), '') AS plain_province,
           nullif(upper(regexp_replace(strip_accents(kabkot), '[^A-Za-z0-9]', '', 'g')), '') AS plain_district,
           count(DISTINCT kabkot_id)::INTEGER AS n_codes, min(kabkot_id) AS code
    FROM district_boundaries
    GROUP BY ALL
)
SELECT im, province, district, coalesce(n_codes, 0) AS n_candidates,
       CASE WHEN n_codes = 1 THEN code END AS kabkot_id, row_amount
FROM sheet_rows LEFT JOIN codes
  ON plain_province = upper(regexp_replace(strip_accents(province), '[^A-Za-z0-9]', '', 'g'))
 AND plain_district = upper(regexp_replace(strip_accents(district), '[^A-Za-z0-9]', '', 'g'))
WHERE im IS NOT NULL AND granularity = 'District'
