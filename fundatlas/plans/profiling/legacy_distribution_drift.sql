WITH older AS (
    SELECT COLUMNS('^(startdate|tec|fy.*)$')::DOUBLE FROM portfolio_legacy WHERE im IS NOT NULL
), newer AS (
    SELECT COLUMNS('^(tec|fy.*)$')::DOUBLE FROM portfolio
), sides AS (
    SELECT *, true AS is_old FROM (UNPIVOT older ON COLUMNS(*) INTO NAME column_name VALUE x) WHERE NOT isnan(x)
    UNION ALL
    SELECT *, false FROM (UNPIVOT newer ON COLUMNS(*) INTO NAME column_name VALUE x) WHERE NOT isnan(x)
), gaps AS (
    SELECT column_name, is_old,
           sum(is_old::INTEGER) OVER up_to / nullif(sum(is_old::INTEGER) OVER whole, 0)
           - sum(1 - is_old::INTEGER) OVER up_to / nullif(sum(1 - is_old::INTEGER) OVER whole, 0) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY x)
), moved AS (
    SELECT column_name, count(*) FILTER (NOT is_old) AS n_current, max(abs(gap)) AS drift FROM gaps GROUP BY ALL
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY column_name ORDER BY x) AS place,
           count(*) OVER (PARTITION BY column_name)::DOUBLE AS size,
           count(*) OVER (PARTITION BY column_name, x) AS ties
    FROM sides
    WHERE is_old
)
SELECT column_name, count(x) AS n, avg(x) AS mean,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.10) AS p10, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.50) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.90) AS p90,
       quantile_cont(x, 0.95) AS p95,
       sum(2 * x * (2 * place - size - 1) / (size * (size - 1))) FILTER (size > 1) AS gini_mean_diff,
       (1 - sum(ties ** 2 / size ** 3) FILTER (size > 1)) / (1 - 1 / max(size) ** 2) AS tie_index,
       coalesce(max(n_current), 0) AS n_current, max(drift) AS drift
FROM (DESCRIBE older) LEFT JOIN ranked USING (column_name) LEFT JOIN moved USING (column_name)
GROUP BY column_name
