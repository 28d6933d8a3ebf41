WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio_legacy ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount) AND im IS NOT NULL
), places AS (
    SELECT DISTINCT district, province FROM long_rows
), mismatches AS (
    SELECT coalesce(district, kabkot) AS district, province, provno
    FROM places FULL JOIN legacy_boundaries ON district IS NOT DISTINCT FROM kabkot
    WHERE provno IS NULL AND coalesce(district, kabkot) IS NOT NULL
)
SELECT * FROM mismatches ORDER BY province DESC NULLS LAST, district DESC
