SELECT make_timestamp(epoch_us(revised_at))::DATE AS revised_day, count(*) AS n_revisions,
       count(*) FILTER (change_type = 'delete') AS n_deletes,
       count(*) FILTER (epoch_us(received_at) - epoch_us(revised_at) > 86400000000) AS n_late
FROM (SELECT DISTINCT revision_id, change_type, revised_at, received_at FROM portfolio_revisions)
GROUP BY ALL
