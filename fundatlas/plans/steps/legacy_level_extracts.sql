WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio_legacy ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount) AND im IS NOT NULL
), extracts(name, granularity) AS (
    VALUES ('dist', 'District'), ('prov', 'Provincial'), ('natl', 'Nationwide')
)
SELECT 'all' AS output_name, count(*) AS n_rows, coalesce(sum(amount), 0) AS amount FROM long_rows
UNION ALL
SELECT name, count(amount), coalesce(sum(amount), 0) FROM extracts LEFT JOIN long_rows USING (granularity) GROUP BY name
