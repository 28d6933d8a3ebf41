WITH sheet_rows AS (
    SELECT * REPLACE (if(isnan(tec), NULL, tec) AS tec),
           coalesce(list_sum([cell FOR cell IN cells IF NOT isnan(cell)]), 0) AS row_amount,
           len([cell FOR cell IN cells IF cell <> 0 AND NOT isnan(cell)]) AS funded_years
    FROM (SELECT *, [*COLUMNS('^fy')] AS cells FROM portfolio)
)
SELECT im, count(*) AS n_rows, max(tec) AS tec, sum(row_amount) AS fy_amount, sum(row_amount) - max(tec) AS overstated
FROM sheet_rows
WHERE im IS NOT NULL AND funded_years > 0
GROUP BY im
HAVING count(*) >= 2 AND count(*) = count(*) FILTER (abs(sheet_rows.tec - row_amount) < 2)
