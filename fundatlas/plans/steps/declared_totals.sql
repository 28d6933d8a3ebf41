SELECT row_id, im, if(isnan(tec), NULL, tec) AS tec FROM portfolio
