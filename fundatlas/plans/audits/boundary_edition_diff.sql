WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount)
), older AS (
    SELECT kabcode_nu AS kabkot_id, min(kabkot) AS old_name, min(provinsi) AS old_province
    FROM legacy_boundaries WHERE kabcode_nu IS NOT NULL GROUP BY ALL
), newer AS (
    SELECT kabkot_id, min(kabkot) AS new_name, min(provinsi) AS new_province
    FROM district_boundaries WHERE kabkot_id IS NOT NULL GROUP BY ALL
)
SELECT kabkot_id, old_name, old_province, new_name, new_province,
       CASE WHEN older.kabkot_id IS NULL THEN 'added'
            WHEN newer.kabkot_id IS NULL THEN 'removed'
            WHEN old_name IS NOT DISTINCT FROM new_name AND old_province IS NOT DISTINCT FROM new_province THEN 'same'
            ELSE 'changed' END AS status,
       coalesce(amount, 0) AS amount
FROM older FULL JOIN newer USING (kabkot_id)
LEFT JOIN (SELECT kabkot_id, sum(amount) AS amount FROM long_rows GROUP BY ALL) USING (kabkot_id)
