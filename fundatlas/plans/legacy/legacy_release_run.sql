WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio_legacy ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount) AND im IS NOT NULL
), flagged AS (
    SELECT * REPLACE (if(isnan(tec), NULL, tec) AS tec, if(isnan(startdate), NULL, startdate) AS startdate),
           sum(amount) OVER (PARTITION BY im) AS total_amt,
           (abs(if(isnan(tec), NULL, tec) - total_amt) < 2)::INTEGER AS tec_diff,
           (granularity = 'Provincial')::INTEGER AS prov,
           (granularity = 'District')::INTEGER AS dist,
           (granularity = 'Nationwide')::INTEGER AS "national"
    FROM long_rows
), places AS (
    SELECT DISTINCT district, province FROM long_rows
), review_list AS (
    SELECT coalesce(district, kabkot) AS district, provno
    FROM places FULL JOIN legacy_boundaries ON district IS NOT DISTINCT FROM kabkot
), joined AS (
    SELECT amount FROM flagged LEFT JOIN legacy_boundaries ON district IS NOT DISTINCT FROM kabkot WHERE dist = 1
), unmatched AS (
    SELECT DISTINCT district
    FROM portfolio_legacy ANTI JOIN legacy_boundaries ON district IS NOT DISTINCT FROM kabkot
    WHERE im IS NOT NULL
)
SELECT 'portfolio' AS output_name, count(*) AS n_rows, coalesce(sum(amount), 0) AS amount FROM flagged
UNION ALL SELECT 'geojoin', count(*), coalesce(sum(amount), 0) FROM joined
UNION ALL SELECT 'shapes', count(*), coalesce(sum(amount), 0) FROM joined
UNION ALL SELECT 'profile', count(*), NULL FROM (DESCRIBE portfolio_legacy)
UNION ALL SELECT 'discrepancies', count(DISTINCT im), NULL FROM flagged WHERE tec_diff = 0
UNION ALL SELECT 'review_list', count(*), NULL FROM review_list
UNION ALL SELECT 'mismatches', count(district), NULL FROM review_list WHERE provno IS NULL
UNION ALL SELECT 'crosswalk', count(*), NULL FROM legacy_boundaries
UNION ALL SELECT 'unmatched', count(*), NULL FROM unmatched
