WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio_legacy ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount) AND im IS NOT NULL AND granularity = 'District'
)
SELECT province, district, sum(amount) AS n FROM long_rows GROUP BY ALL
