SELECT sector, count(*) AS n FROM portfolio WHERE sector IS NOT NULL GROUP BY sector ORDER BY sector
