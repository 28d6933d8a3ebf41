SELECT row_id, granularity, (granularity = 'Provincial')::INTEGER AS prov, (granularity = 'District')::INTEGER AS dist,
       (granularity = 'Nationwide')::INTEGER AS "national"
FROM portfolio
