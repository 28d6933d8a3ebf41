WITH winners AS (
    SELECT * FROM portfolio_revisions
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revised_at DESC, revision_id DESC) = 1
), revised AS (
    SELECT * FROM portfolio ANTI JOIN winners USING (row_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_type, revised_at, received_at) FROM winners WHERE change_type <> 'delete'
)
SELECT row_id, im, province, district, kabkot_id, granularity, sector, partner, startdate, enddate,
       if(isnan(COLUMNS('^(tec|fy.*)$')), NULL, COLUMNS('^(tec|fy.*)$')) AS '\1',
       notes, revision_id
FROM revised
