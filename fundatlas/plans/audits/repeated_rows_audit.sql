WITH copies AS (
    SELECT im, province, district, kabkot_id, granularity, sector, partner, startdate, enddate, notes,
           if(isnan(COLUMNS('^(tec|fy.*)$')), NULL, COLUMNS('^(tec|fy.*)$')) AS '\1',
           min(row_id) AS first_row_id, count(*) AS n_copies
    FROM portfolio
    GROUP BY ALL
)
SELECT first_row_id, im, n_copies, (n_copies - 1) * coalesce(list_sum([*COLUMNS('^fy')]), 0) AS surplus_amount
FROM copies
WHERE n_copies > 1
