SELECT count(*) AS n_groups FROM (SELECT DISTINCT im, province, district FROM portfolio)
