WITH current_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount) AND im IS NOT NULL
), legacy_rows AS (
    SELECT *
    FROM (UNPIVOT portfolio_legacy ON COLUMNS('^fy') INTO NAME fiscal_year VALUE amount)
    WHERE amount <> 0 AND NOT isnan(amount) AND im IS NOT NULL
)
SELECT im, fiscal_year, legacy_amount, current_amount,
       CASE WHEN current_amount IS NULL THEN 'legacy_only'
            WHEN legacy_amount IS NULL THEN 'current_only'
            WHEN round(abs(legacy_amount - current_amount), 2) < 2 THEN 'agrees'
            ELSE 'differs' END AS status
FROM (SELECT im, fiscal_year, sum(amount) AS legacy_amount FROM legacy_rows GROUP BY ALL)
FULL JOIN (SELECT im, fiscal_year, sum(amount) AS current_amount FROM current_rows GROUP BY ALL) USING (im, fiscal_year)
WHERE fiscal_year IN (SELECT column_name FROM (DESCRIBE portfolio))
  AND fiscal_year IN (SELECT column_name FROM (DESCRIBE portfolio_legacy))
