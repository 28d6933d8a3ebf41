WITH numbers AS (
    SELECT COLUMNS('^(kabkot_id|tec|fy.*)$')::DOUBLE FROM portfolio
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY column_name ORDER BY x) AS place,
           count(*) OVER (PARTITION BY column_name)::DOUBLE AS size,
           count(*) OVER (PARTITION BY column_name, x) AS ties
    FROM (UNPIVOT numbers ON COLUMNS(*) INTO NAME column_name VALUE x)
    WHERE NOT isnan(x)
)
SELECT column_name, count(x) AS n, avg(x) AS mean,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.10) AS p10, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.50) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.90) AS p90,
       quantile_cont(x, 0.95) AS p95,
       sum(2 * x * (2 * place - size - 1) / (size * (size - 1))) FILTER (size > 1) AS gini_mean_diff,
       (1 - sum(ties ** 2 / size ** 3) FILTER (size > 1)) / (1 - 1 / max(size) ** 2) AS tie_index
FROM (DESCRIBE numbers) LEFT JOIN ranked USING (column_name)
GROUP BY column_name
