WITH checked AS (
    SELECT DISTINCT revision_id, kabkot_id, district, revised_at,
           CASE WHEN kabkot_id IS NULL THEN 'missing_code'
                WHEN NOT EXISTS (FROM district_boundaries AS b WHERE b.kabkot_id = r.kabkot_id) THEN 'unknown_code'
                WHEN NOT EXISTS (
                    FROM district_boundaries AS b WHERE b.kabkot_id = r.kabkot_id AND b.kabkot = r.district
                ) THEN 'name_differs' END AS problem
    FROM portfolio_revisions AS r
    WHERE change_type <> 'delete' AND granularity = 'District'
)
SELECT kabkot_id, district, problem, count(*) AS n_revisions,
       min(revised_at) AS first_revised_at, max(revised_at) AS last_revised_at
FROM checked
WHERE problem IS NOT NULL
GROUP BY ALL
