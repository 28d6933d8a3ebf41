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
)
SELECT district AS kabkot, provno, kabkotno, kode2010, provinsi, kabcode_nu, kode2010b,
       im, amount, tec, total_amt, tec_diff, province, granularity, sector, startdate,
       fiscal_year, prov, dist, "national", geometry
FROM flagged LEFT JOIN legacy_boundaries ON district IS NOT DISTINCT FROM kabkot
WHERE granularity = 'District'
