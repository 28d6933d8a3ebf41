SELECT count(*) AS n_groups
FROM (SELECT DISTINCT province, district FROM portfolio_legacy WHERE im IS NOT NULL)
