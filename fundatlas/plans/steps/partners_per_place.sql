SELECT DISTINCT province, district, partner FROM portfolio
