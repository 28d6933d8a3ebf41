WITH effective AS (
    SELECT province, district, new_district FROM district_recodes
    WHERE accepted AND district IS NOT NULL AND new_district IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY province, district ORDER BY proposed_at DESC, recode_id DESC) = 1
), places AS (
    SELECT province, district, count(*) AS n_rows, district IN (SELECT kabkot FROM legacy_boundaries) AS is_known
    FROM portfolio_legacy
    WHERE im IS NOT NULL AND district IS NOT NULL
    GROUP BY province, district
)
SELECT places.province, places.district, n_rows,
       CASE WHEN is_known OR new_district IS NULL THEN places.district ELSE new_district END AS final_district,
       CASE WHEN is_known THEN 'matched'
            WHEN new_district IS NULL THEN 'open'
            WHEN new_district IN (SELECT kabkot FROM legacy_boundaries) THEN 'recoded'
            ELSE 'still_unmatched' END AS outcome
FROM places
LEFT JOIN effective ON places.province IS NOT DISTINCT FROM effective.province AND places.district = effective.district
