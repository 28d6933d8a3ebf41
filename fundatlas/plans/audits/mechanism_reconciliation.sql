WITH sheet_rows AS (
    SELECT * REPLACE (if(isnan(tec), NULL, tec) AS tec),
           coalesce(list_sum([cell FOR cell IN cells IF NOT isnan(cell)]), 0) AS row_amount,
           len([cell FOR cell IN cells IF cell <> 0 AND NOT isnan(cell)]) AS funded_years
    FROM (SELECT *, [*COLUMNS('^fy')] AS cells FROM portfolio)
), mechanisms AS (
    SELECT im, count(*) AS n_rows, sum(row_amount) AS fy_amount, min(tec) AS tec_min, max(tec) AS tec_max,
           CASE WHEN sum(funded_years) = 0 THEN 'no_amounts'
                WHEN tec_max IS NULL THEN 'no_tec'
                WHEN tec_min <> tec_max THEN 'tec_varies'
                WHEN abs(tec_max - fy_amount) < 2 THEN 'agrees'
                WHEN tec_max > fy_amount THEN 'declared_higher'
                ELSE 'declared_lower' END AS status
    FROM sheet_rows
    GROUP BY im
)
SELECT * FROM mechanisms
