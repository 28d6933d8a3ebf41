WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio_legacy ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount) AND im IS NOT NULL
), places AS (
    SELECT DISTINCT district, province FROM long_rows
)
SELECT coalesce(district, kabkot) AS district, province, provno, kabkotno, kode2010, provinsi, kabcode_nu, kode2010b
FROM places FULL JOIN legacy_boundaries ON district IS NOT DISTINCT FROM kabkot
