WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount)
), years AS (
    SELECT column_name AS fiscal_year FROM (DESCRIBE portfolio) WHERE column_name ILIKE 'fy%'
), classified AS (
    SELECT *, coalesce(granularity NOT IN ('District', 'Provincial', 'Nationwide'), true) AS unassigned FROM long_rows
)
SELECT fiscal_year,
       coalesce(sum(amount), 0) AS sheet_amount,
       coalesce(sum(amount) FILTER (granularity = 'District'), 0) AS district_amount,
       coalesce(sum(amount) FILTER (granularity = 'Provincial'), 0) AS provincial_amount,
       coalesce(sum(amount) FILTER (granularity = 'Nationwide'), 0) AS national_amount,
       coalesce(sum(amount) FILTER (unassigned), 0) AS unassigned_amount,
       count(amount) FILTER (unassigned) AS n_unassigned
FROM years LEFT JOIN classified USING (fiscal_year)
GROUP BY fiscal_year
