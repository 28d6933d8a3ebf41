SELECT startdate, count(*) AS n
FROM portfolio_legacy
WHERE im IS NOT NULL AND NOT isnan(startdate)
GROUP BY startdate
ORDER BY startdate
