WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount)
), flagged AS (
    SELECT * REPLACE (if(isnan(tec), NULL, tec) AS tec),
           sum(amount) OVER (PARTITION BY im) AS total_amt,
           (abs(if(isnan(tec), NULL, tec) - total_amt) < 2)::INTEGER AS tec_diff,
           (granularity = 'Provincial')::INTEGER AS prov,
           (granularity = 'District')::INTEGER AS dist,
           (granularity = 'Nationwide')::INTEGER AS "national"
    FROM long_rows
), counts AS (
    SELECT province, district, kabkot_id, count(*) AS n FROM portfolio WHERE district <> '`' GROUP BY ALL
)
SELECT 'investments_all' AS output_name, count(*) AS n_rows, coalesce(sum(amount), 0) AS amount FROM flagged
UNION ALL SELECT 'investments_dist', count(*), coalesce(sum(amount), 0) FROM flagged WHERE dist = 1
UNION ALL SELECT 'investments_prov', count(*), coalesce(sum(amount), 0) FROM flagged WHERE prov = 1
UNION ALL SELECT 'investments_natl', count(*), coalesce(sum(amount), 0) FROM flagged WHERE "national" = 1
UNION ALL SELECT 'profile', count(*), NULL FROM (DESCRIBE portfolio)
UNION ALL SELECT 'district_crosswalk', count(*), NULL FROM district_boundaries
UNION ALL SELECT 'province_crosswalk', count(*), NULL FROM province_boundaries
UNION ALL SELECT 'key_audit', 2, NULL
UNION ALL SELECT 'discrepancies', count(*), NULL FROM (SELECT DISTINCT im FROM flagged WHERE tec_diff = 0)
UNION ALL SELECT 'district_join', count(*), NULL
FROM counts LEFT JOIN district_boundaries AS boundary ON counts.kabkot_id IS NOT DISTINCT FROM boundary.kabkot_id
