WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount)
), places AS (
    SELECT DISTINCT district, province FROM long_rows
)
SELECT coalesce(district, kabkot) AS district, province, objectid, kabkot_id, provinsi
FROM places FULL JOIN district_boundaries ON district IS NOT DISTINCT FROM kabkot
