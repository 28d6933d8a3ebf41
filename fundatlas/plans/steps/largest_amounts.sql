WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount)
)
SELECT row_number() OVER (ORDER BY amount DESC, row_id DESC, fiscal_year DESC)::INTEGER AS place,
       row_id, im, fiscal_year, amount
FROM long_rows
QUALIFY place <= 100
