SELECT row_id, province, district, portfolio.kabkot_id, objectid, kabkot, provinsi
FROM portfolio LEFT JOIN district_boundaries AS boundary ON portfolio.kabkot_id IS NOT DISTINCT FROM boundary.kabkot_id
WHERE granularity = 'District'
