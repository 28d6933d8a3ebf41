WITH RECURSIVE effective AS (
    SELECT province, district, new_district FROM district_recodes
    WHERE accepted AND district IS NOT NULL AND new_district IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY province, district ORDER BY proposed_at DESC, recode_id DESC) = 1
), walk AS (
    SELECT province, district, new_district AS reached, [district] AS visited FROM effective
    UNION ALL
    SELECT walk.province, walk.district, new_district, list_append(visited, reached)
    FROM walk JOIN effective ON walk.province IS NOT DISTINCT FROM effective.province AND reached = effective.district
    WHERE NOT list_contains(visited, reached)
), recoded AS (
    SELECT province, district, if(list_contains(visited, reached), NULL, reached) AS final_district FROM walk
    QUALIFY row_number() OVER (PARTITION BY province, district ORDER BY len(visited) DESC) = 1
), known AS (
    SELECT unnest([1, 2]) AS attempt, provinsi, kabkot, kabkot_id FROM district_boundaries WHERE kabkot_id IS NOT NULL
    UNION ALL
    SELECT 3, provinsi, kabkot, kabcode_nu FROM legacy_boundaries
    WHERE kabcode_nu IN (SELECT kabkot_id FROM district_boundaries)
), tried AS (
    SELECT province, district, attempt, if(attempt = 1, district, coalesce(final_district, district)) AS name
    FROM (SELECT DISTINCT province, district, unnest([1, 2, 3]) AS attempt FROM portfolio_legacy)
    LEFT JOIN recoded USING (province, district)
), matches AS (
    SELECT province, district, 'District' AS granularity, tried.attempt,
           count(DISTINCT kabkot_id)::INTEGER AS n_codes, if(n_codes = 1, min(kabkot_id), NULL) AS code
    FROM tried JOIN known
      ON tried.attempt = known.attempt
     AND upper(regexp_replace(strip_accents(province), '[^A-Za-z0-9]', '', 'g'))
         = nullif(upper(regexp_replace(strip_accents(provinsi), '[^A-Za-z0-9]', '', 'g')), '')
     AND upper(regexp_replace(strip_accents(name), '[^A-Za-z0-9]', '', 'g'))
         = nullif(upper(regexp_replace(strip_accents(kabkot), '[^A-Za-z0-9]', '', 'g')), '')
    GROUP BY province, district, tried.attempt
    QUALIFY row_number() OVER (PARTITION BY province, district ORDER BY tried.attempt) = 1
), names AS (
    SELECT kabkot_id AS code, first(kabkot ORDER BY objectid) AS kabkot FROM district_boundaries GROUP BY ALL
), dated AS (
    SELECT *,
           CASE WHEN startdate >= 18264 AND startdate < 73051 THEN DATE '1899-12-30' + floor(startdate)::INTEGER END AS day,
           CASE WHEN startdate = floor(startdate) AND startdate BETWEEN 1950 AND 2099 THEN startdate END AS bare_year
    FROM portfolio_legacy
    WHERE im IS NOT NULL
)
SELECT im, province, if(n_codes = 1, kabkot, dated.district) AS district, code AS kabkot_id, granularity, sector,
       coalesce(bare_year, year(day))::INTEGER AS start_year, day AS start_date,
       if(isnan(COLUMNS('^(tec|fy.*)$')), NULL, COLUMNS('^(tec|fy.*)$')) AS '\1',
       dated.district AS typed_district, ['name', 'recode', 'old_layer'][attempt] AS matched_by,
       coalesce(n_codes, 0) AS n_candidates
FROM dated LEFT JOIN matches USING (province, district, granularity) LEFT JOIN names USING (code)
