SELECT count(*) FILTER (y.im IS NULL) AS x_only, count(*) FILTER (x.im IS NULL) AS y_only,
       x_only + y_only = 0 AS identical
FROM (SELECT DISTINCT im FROM portfolio WHERE im IS NOT NULL) AS x
FULL JOIN (SELECT DISTINCT im FROM portfolio_legacy WHERE im IS NOT NULL) AS y ON x.im = y.im
