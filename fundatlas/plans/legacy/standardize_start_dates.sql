WITH classified AS (
    SELECT im, province, district, if(isnan(startdate), NULL, startdate) AS startdate,
           CASE WHEN startdate IS NULL OR isnan(startdate) THEN 'missing'
                WHEN startdate = floor(startdate) AND startdate BETWEEN 1950 AND 2099 THEN 'year'
                WHEN startdate >= 18264 AND startdate < 73051 THEN 'serial'
                ELSE 'invalid' END AS date_kind
    FROM portfolio_legacy
    WHERE im IS NOT NULL
), dated AS (
    SELECT *, CASE WHEN date_kind = 'serial' THEN DATE '1899-12-30' + floor(startdate)::INTEGER END AS start_date
    FROM classified
)
SELECT im, province, district, startdate, date_kind,
       (CASE WHEN date_kind = 'year' THEN startdate ELSE year(start_date) END)::INTEGER AS start_year, start_date
FROM dated
