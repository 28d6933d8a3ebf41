SELECT district, count(*) AS n
FROM portfolio_legacy ANTI JOIN legacy_boundaries ON district IS NOT DISTINCT FROM kabkot
WHERE im IS NOT NULL
GROUP BY district
