SELECT row_id, province, nullif(district, '`') AS district, kabkot_id FROM portfolio
