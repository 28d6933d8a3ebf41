WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio_legacy ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount) AND im IS NOT NULL AND granularity = 'District'
)
SELECT district, n_matches, n_rows, true_amount,
       n_matches * true_amount AS joined_amount, joined_amount - true_amount AS excess_amount
FROM (SELECT district, count(*) AS n_rows, sum(amount) AS true_amount FROM long_rows GROUP BY ALL)
JOIN (SELECT kabkot, count(*) AS n_matches FROM legacy_boundaries GROUP BY ALL) ON district IS NOT DISTINCT FROM kabkot
WHERE n_matches > 1
