WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount)
), extracts(name, granularity) AS (
    VALUES ('dist', 'District'), ('prov', 'Provincial'), ('natl', 'Nationwide')
)
SELECT 'all' AS extract_name, row_id, granularity, fiscal_year, amount FROM long_rows
UNION ALL
SELECT name, row_id, granularity, fiscal_year, amount FROM long_rows JOIN extracts USING (granularity)
