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
), finished AS (
    SELECT *, list_contains(visited, reached) AS is_circular FROM walk
    QUALIFY row_number() OVER (PARTITION BY province, district ORDER BY len(visited) DESC) = 1
)
SELECT province, district, CASE WHEN NOT is_circular THEN reached END AS final_district,
       CASE WHEN NOT is_circular THEN len(visited)::INTEGER END AS n_hops, is_circular
FROM finished
