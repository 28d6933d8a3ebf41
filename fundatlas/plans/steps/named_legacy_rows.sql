SELECT im, province, district, granularity, sector,
       if(isnan(COLUMNS('^(startdate|tec|fy.*)$')), NULL, COLUMNS('^(startdate|tec|fy.*)$')) AS '\1'
FROM portfolio_legacy
WHERE im IS NOT NULL
