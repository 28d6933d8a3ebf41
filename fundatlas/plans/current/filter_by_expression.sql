WITH long_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount)
), cuts AS (
    SELECT 'refunds' AS cut_name, * FROM long_rows WHERE amount < 0
    UNION ALL
    SELECT 'large_local', * FROM long_rows WHERE province <> 'NATIONWIDE' AND amount >= 1000000
    UNION ALL
    SELECT 'uncoded', * FROM long_rows WHERE granularity = 'District' AND kabkot_id IS NULL
)
SELECT cut_name, row_id, fiscal_year, im, province, granularity, amount FROM cuts
