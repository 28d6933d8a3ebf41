SELECT im, if(isnan(COLUMNS('^(tec|fy.*)$')), NULL, COLUMNS('^(tec|fy.*)$')) AS '\1',
       row_id, province, district, kabkot_id, granularity, sector, partner, startdate, enddate, notes
FROM portfolio
