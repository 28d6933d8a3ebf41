SELECT row_id, startdate, enddate,
       CASE WHEN startdate > enddate THEN 'swapped' WHEN startdate <= enddate THEN 'in_order' END AS date_order
FROM portfolio
