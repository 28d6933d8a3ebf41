WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount) AND granularity = 'District'
), years AS (
    SELECT column_name AS fiscal_year FROM (DESCRIBE portfolio) WHERE column_name ILIKE 'fy%'
), districts AS (
    SELECT kabkot_id, kabkot, provinsi FROM district_boundaries WHERE kabkot_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kabkot_id ORDER BY objectid) = 1
), cells AS (
    SELECT *, unnest((SELECT list(fiscal_year) FROM years)) AS fiscal_year FROM districts
)
SELECT kabkot_id, fiscal_year, kabkot, provinsi, coalesce(sum(amount), 0) AS amount, count(DISTINCT im) AS n_mechanisms
FROM cells LEFT JOIN long_rows USING (kabkot_id, fiscal_year)
GROUP BY ALL
