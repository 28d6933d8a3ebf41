WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount)
), means AS (
    SELECT im, CASE WHEN count(if(isnan(tec), NULL, tec)) = count(*) THEN avg(tec) END AS tec,
           avg(amount) AS mean_amount, sum(amount) AS fy_amount
    FROM long_rows
    GROUP BY im
)
SELECT *, tec - fy_amount AS diff FROM means
