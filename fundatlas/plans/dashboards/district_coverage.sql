WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount) AND granularity = 'District'
), districts AS (
    SELECT kabkot_id, kabkot, provinsi FROM district_boundaries WHERE kabkot_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kabkot_id ORDER BY objectid) = 1
)
SELECT provinsi, count(*) AS n_districts,
       count(*) FILTER (kabkot_id IN (SELECT kabkot_id FROM long_rows)) AS n_funded,
       count(*) FILTER (kabkot_id IN (SELECT kabkot_id FROM long_rows)) / count(*) AS funded_share
FROM districts
GROUP BY provinsi
