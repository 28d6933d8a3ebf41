WITH sheet_rows AS (
    SELECT * REPLACE (if(isnan(tec), NULL, tec) AS tec),
           coalesce(list_sum([cell FOR cell IN cells IF NOT isnan(cell)]), 0) AS row_amount,
           len([cell FOR cell IN cells IF cell <> 0 AND NOT isnan(cell)]) AS funded_years
    FROM (SELECT *, [*COLUMNS('^fy')] AS cells FROM portfolio)
)
SELECT province, sector, sum(row_amount) AS n FROM sheet_rows GROUP BY ALL
