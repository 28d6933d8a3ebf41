WITH x AS (
    SELECT 'province' AS key_name, province AS key_value FROM portfolio WHERE province <> 'NATIONWIDE'
    UNION
    SELECT 'district_code', kabkot_id::VARCHAR FROM portfolio WHERE district <> '`'
), y AS (
    SELECT 'province' AS key_name, provinsi AS key_value FROM district_boundaries
    UNION
    SELECT 'district_code', kabkot_id::VARCHAR FROM district_boundaries
), one_sided AS (
    SELECT 'portfolio' AS side, * FROM (FROM x EXCEPT FROM y)
    UNION ALL
    SELECT 'boundaries', * FROM (FROM y EXCEPT FROM x)
)
SELECT key_name,
       count(*) FILTER (side = 'portfolio') AS x_only,
       count(*) FILTER (side = 'boundaries') AS y_only,
       count(side) = 0 AS identical
FROM (VALUES ('province'), ('district_code')) AS audited(key_name) LEFT JOIN one_sided USING (key_name)
GROUP BY key_name
