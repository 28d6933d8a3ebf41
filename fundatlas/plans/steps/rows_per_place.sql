SELECT province, district, kabkot_id, count(*) AS n FROM portfolio GROUP BY ALL
