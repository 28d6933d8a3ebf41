WITH described AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('portfolio', 'portfolio_legacy')
), cells AS (
    SELECT 'portfolio' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM portfolio) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'portfolio_legacy', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM portfolio_legacy WHERE im IS NOT NULL)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), present AS (
    SELECT described.*, cells.table_name IS NOT NULL AS is_cell,
           CASE WHEN data_type = 'double' AND cell LIKE '%nan' OR trim(cell, ' ') = '' THEN NULL
                WHEN data_type = 'double' AND cell = '-0.0' THEN '0.0'
                ELSE cell END AS cell
    FROM described LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, position, data_type, count(cell) AS n_present,
       count(*) FILTER (is_cell AND cell IS NULL) AS n_missing, count(DISTINCT cell) AS n_distinct
FROM present
GROUP BY ALL
