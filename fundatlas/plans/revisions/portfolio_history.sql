WITH counted AS (
    SELECT * FROM portfolio_revisions
    QUALIFY row_number() OVER (PARTITION BY row_id, revised_at ORDER BY revision_id DESC) = 1
), events AS (
    SELECT *, lead(revised_at) OVER (PARTITION BY row_id ORDER BY revised_at NULLS FIRST) AS valid_to
    FROM (SELECT * FROM portfolio UNION ALL BY NAME SELECT * FROM counted)
)
SELECT row_id, revision_id, revised_at AS valid_from, valid_to,
       im, province, district, kabkot_id, granularity, sector, partner, startdate, enddate,
       if(isnan(COLUMNS('^(tec|fy.*)$')), NULL, COLUMNS('^(tec|fy.*)$')) AS '\1',
       notes
FROM events
WHERE change_type IS DISTINCT FROM 'delete'
