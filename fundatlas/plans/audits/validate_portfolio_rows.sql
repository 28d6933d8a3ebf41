WITH checked AS (
    SELECT row_id, im,
           im IS NULL AS no_im,
           granularity IS NULL OR granularity NOT IN ('District', 'Provincial', 'Nationwide') AS bad_level,
           district = '`' AS junk_district,
           province IS DISTINCT FROM 'NATIONWIDE'
               AND NOT EXISTS (FROM district_boundaries AS b WHERE b.provinsi = p.province) AS unknown_province,
           granularity = 'District' AND kabkot_id IS NULL AS missing_code,
           kabkot_id IS NOT NULL
               AND NOT EXISTS (FROM district_boundaries AS b WHERE b.kabkot_id = p.kabkot_id) AS unknown_code,
           province IS NOT NULL
               AND EXISTS (FROM district_boundaries AS b WHERE b.kabkot_id = p.kabkot_id)
               AND NOT EXISTS (
                   FROM district_boundaries AS b WHERE b.kabkot_id = p.kabkot_id AND b.provinsi = p.province
               ) AS wrong_province
    FROM portfolio AS p
)
SELECT row_id, rule_name, im
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (row_id, im)) INTO NAME rule_name VALUE broken)
WHERE broken
