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
)
SELECT im, amount, tec, total_amt, tec_diff, row_id, province, nullif(district, '`') AS district, kabkot_id,
       granularity, sector, partner, startdate, enddate, notes, fiscal_year, prov, dist, "national"
FROM flagged
