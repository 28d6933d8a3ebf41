WITH effective AS (
    SELECT province, district, new_district FROM district_recodes
    WHERE accepted AND district IS NOT NULL AND new_district IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY province, district ORDER BY proposed_at DESC, recode_id DESC) = 1
), unmatched AS (
    SELECT province, district, [cell FOR cell IN cells IF cell <> 0 AND NOT isnan(cell)] AS amounts
    FROM (SELECT *, [*COLUMNS('^fy')] AS cells FROM portfolio_legacy) ANTI JOIN legacy_boundaries ON district = kabkot
    WHERE im IS NOT NULL AND district IS NOT NULL AND granularity = 'District'
), places AS (
    SELECT place.province, place.district, count(*) AS n_rows, sum(list_sum(amounts)) AS amount,
           coalesce(new_district, place.district) AS final_district,
           if(new_district IS NULL, 'open', 'still_unmatched') AS outcome
    FROM unmatched AS place LEFT JOIN effective
      ON place.province IS NOT DISTINCT FROM effective.province AND place.district = effective.district
    WHERE len(amounts) > 0
    GROUP BY ALL
)
SELECT * FROM places ANTI JOIN legacy_boundaries ON final_district = kabkot ORDER BY amount DESC
