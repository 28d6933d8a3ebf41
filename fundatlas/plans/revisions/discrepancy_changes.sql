WITH winners AS (
    SELECT * FROM portfolio_revisions
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revised_at DESC, revision_id DESC) = 1
), revised AS (
    SELECT * FROM portfolio ANTI JOIN winners USING (row_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_type, revised_at, received_at) FROM winners WHERE change_type <> 'delete'
), states AS (
    SELECT 'before' AS state, * FROM portfolio
    UNION ALL BY NAME
    SELECT 'after' AS state, * FROM revised
), long_rows AS (
    SELECT *
    FROM (UNPIVOT states ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount)
), checked AS (
    SELECT im, state, amount, abs(if(isnan(tec), NULL, tec) - sum(amount) OVER (PARTITION BY im, state)) >= 2 AS is_off
    FROM long_rows
)
SELECT im,
       CASE WHEN count(*) FILTER (is_off AND state = 'after') = 0 THEN 'closed'
            WHEN count(*) FILTER (is_off AND state = 'before') = 0 THEN 'opened'
            ELSE 'remains' END AS status,
       coalesce(sum(amount) FILTER (state = 'before'), 0) AS amount_before,
       coalesce(sum(amount) FILTER (state = 'after'), 0) AS amount_after
FROM checked
GROUP BY im
HAVING bool_or(is_off)
