WITH cells AS (
    SELECT * FROM (
        UNPIVOT (SELECT COLUMNS('^(kabkot_id|tec|fy.*)$')::DOUBLE FROM portfolio)
        ON COLUMNS(*) INTO NAME column_name VALUE number_value
    ) WHERE NOT isnan(number_value)
    UNION ALL BY NAME
    SELECT * FROM (
        UNPIVOT (SELECT im, province, district, granularity, sector, partner, notes FROM portfolio)
        ON COLUMNS(*) INTO NAME column_name VALUE text_value
    ) WHERE trim(text_value, ' ') <> ''
    UNION ALL BY NAME
    SELECT * FROM (
        UNPIVOT (SELECT startdate, enddate FROM portfolio) ON COLUMNS(*) INTO NAME column_name VALUE time_value
    )
), ranked AS (
    SELECT column_name, number_value, text_value, time_value, count(*) AS n,
           row_number() OVER (PARTITION BY column_name ORDER BY number_value, text_value, time_value)::INTEGER AS place,
           count(*) OVER (PARTITION BY column_name)::INTEGER AS n_distinct,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
    FROM cells
    GROUP BY column_name, number_value, text_value, time_value
)
SELECT column_name, 'low' AS side, place, number_value, text_value, time_value FROM ranked WHERE place <= 5
UNION ALL
SELECT column_name, 'high', n_distinct + 1 - place, number_value, text_value, time_value
FROM ranked WHERE n_distinct - place < 5
