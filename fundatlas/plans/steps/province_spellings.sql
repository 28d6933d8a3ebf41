SELECT DISTINCT province FROM portfolio
