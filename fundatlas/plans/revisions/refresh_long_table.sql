WITH winners AS (
    SELECT * FROM portfolio_revisions
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revised_at DESC, revision_id DESC) = 1
), revised AS (
    SELECT * FROM portfolio ANTI JOIN winners USING (row_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_type, revised_at, received_at) FROM winners WHERE change_type <> 'delete'
), long_rows AS (
    SELECT *
    FROM (UNPIVOT revised ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount)
)
SELECT row_id, fiscal_year, im, amount, if(isnan(tec), NULL, tec) AS tec,
       sum(amount) OVER (PARTITION BY im) AS total_amt,
       (abs(if(isnan(tec), NULL, tec) - total_amt) < 2)::INTEGER AS tec_diff, granularity
FROM long_rows
