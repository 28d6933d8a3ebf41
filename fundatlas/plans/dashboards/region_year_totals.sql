WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount)
), regions AS (
    SELECT provinsi, region_name FROM province_boundaries WHERE provinsi <> 'NATIONWIDE'
    QUALIFY row_number() OVER (PARTITION BY provinsi ORDER BY objectid) = 1
)
SELECT CASE WHEN province = 'NATIONWIDE' THEN 'nationwide' WHEN region_name IS NULL THEN 'unplaced'
            ELSE 'region' END AS area_kind,
       region_name, fiscal_year, sum(amount) AS amount, count(DISTINCT im) AS n_mechanisms
FROM long_rows LEFT JOIN regions ON province = provinsi
GROUP BY ALL
