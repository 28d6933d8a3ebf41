WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount)
), totalled AS (
    SELECT im, if(isnan(tec), NULL, tec) AS declared, sum(amount) OVER (PARTITION BY im) AS computed FROM long_rows
)
SELECT im, avg(declared) AS tec, max(computed) AS fy_amount, avg(declared) - max(computed) AS diff
FROM totalled
WHERE abs(declared - computed) >= 2
GROUP BY im
ORDER BY diff DESC
