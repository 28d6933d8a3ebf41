SELECT district, count(*) AS n
FROM portfolio ANTI JOIN district_boundaries ON district IS NOT DISTINCT FROM kabkot
GROUP BY district
