SELECT row_id, im, fiscal_year, if(isnan(amount), NULL, amount) AS amount
FROM portfolio UNPIVOT INCLUDE NULLS (amount FOR fiscal_year IN (COLUMNS('^fy')))
