WITH copies AS (
    SELECT im, province, district, kabkot_id, granularity, sector, partner, startdate, enddate, notes,
           if(isnan(tec), NULL, tec) AS tec, [if(isnan(cell), 0, coalesce(cell, 0)) FOR cell IN cells] AS amounts,
           count(*) AS n_copies
    FROM (SELECT *, [*COLUMNS('^fy')] AS cells FROM portfolio)
    GROUP BY ALL
), mechanisms AS (
    SELECT im, min(tec) AS lowest, max(tec) AS highest, sum(list_sum(amounts) * n_copies) AS fy_amount,
           sum(list_sum(amounts)) AS without_copies, greatest(max(list_max(amounts)), 0) AS largest,
           count(*) = count(*) FILTER (abs(tec - list_sum(amounts)) < 2) AS always_whole
    FROM copies
    WHERE list_min(amounts) <> 0 OR list_max(amounts) <> 0
    GROUP BY im
)
SELECT im, highest AS tec, fy_amount,
       CASE WHEN lowest <> highest THEN 'tec_varies'
            WHEN abs(highest - without_copies) < 2 THEN 'pasted_rows'
            WHEN always_whole THEN 'pre_tallied'
            WHEN abs(highest - (fy_amount - largest + largest / 1000)) < 2 THEN 'wrong_unit'
            ELSE 'unexplained' END AS cause
FROM mechanisms
WHERE abs(lowest - fy_amount) >= 2 OR abs(highest - fy_amount) >= 2
