WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount) AND granularity = 'District'
)
SELECT CASE grouping(province, district) WHEN 0 THEN 'district' WHEN 1 THEN 'province' ELSE 'total' END AS row_kind,
       province, district,
       coalesce(sum(amount) FILTER (fiscal_year = 'fy14'), 0) AS fy14,
       coalesce(sum(amount) FILTER (fiscal_year = 'fy15'), 0) AS fy15,
       coalesce(sum(amount) FILTER (fiscal_year = 'fy16'), 0) AS fy16,
       coalesce(sum(amount) FILTER (fiscal_year = 'fy17'), 0) AS fy17,
       coalesce(sum(amount) FILTER (fiscal_year = 'fy18'), 0) AS fy18,
       coalesce(sum(amount) FILTER (fiscal_year = 'fy19'), 0) AS fy19,
       coalesce(sum(amount), 0) AS total_amount
FROM (SELECT * REPLACE (nullif(district, '`') AS district) FROM long_rows)
GROUP BY ROLLUP (province, district)
