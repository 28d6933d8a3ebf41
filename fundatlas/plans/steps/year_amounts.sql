SELECT row_id, if(isnan(COLUMNS('^(fy.*)$')), NULL, COLUMNS('^(fy.*)$')) AS '\1' FROM portfolio
