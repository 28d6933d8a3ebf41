SELECT row_id, nullif(im, 'NA') AS im, nullif(province, 'NA') AS province, nullif(district, 'NA') AS district,
       kabkot_id, nullif(granularity, 'NA') AS granularity, nullif(sector, 'NA') AS sector,
       nullif(partner, 'NA') AS partner, startdate, enddate,
       if(isnan(COLUMNS('^(tec|fy.*)$')), NULL, COLUMNS('^(tec|fy.*)$')) AS '\1',
       nullif(notes, 'NA') AS notes
FROM portfolio
