WITH counts AS (
    SELECT province, district, kabkot_id, count(*) AS n FROM portfolio WHERE district <> '`' GROUP BY ALL
)
SELECT counts.*, objectid, kabkot, provinsi
FROM counts LEFT JOIN district_boundaries AS boundary ON counts.kabkot_id IS NOT DISTINCT FROM boundary.kabkot_id
