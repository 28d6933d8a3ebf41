SELECT 'district' AS layer, objectid, kabkot, kabkot_id, provinsi FROM district_boundaries
UNION ALL BY NAME
SELECT 'province' AS layer, objectid, provinsi, region_name FROM province_boundaries
