SELECT kabkot_id, district, count(*) AS n_rows,
       count(*) OVER (PARTITION BY kabkot_id) AS names_for_code,
       count(*) OVER (PARTITION BY district) AS codes_for_name,
       row_number() OVER (PARTITION BY kabkot_id ORDER BY count(*) DESC, district) = 1 AS is_usual_name
FROM portfolio
WHERE kabkot_id IS NOT NULL AND district IS NOT NULL
GROUP BY kabkot_id, district
QUALIFY names_for_code > 1 OR codes_for_name > 1
