WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount) AND granularity = 'District'
)
SELECT row_id, fiscal_year, amount, province, district, objectid, boundary.kabkot_id
FROM long_rows LEFT JOIN district_boundaries AS boundary
  ON province IS NOT DISTINCT FROM provinsi AND district IS NOT DISTINCT FROM kabkot
