WITH compared AS (
    SELECT family, m.sales AS units, [is_national_holiday, is_regional_holiday, is_local_holiday] AS flags,
           avg(m.sales) FILTER (NOT (is_national_holiday OR is_regional_holiday OR is_local_holiday))
               OVER (PARTITION BY store_nbr, family, day_of_week) AS expectation
    FROM mart m
    WHERE date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL AND isfinite(m.sales)
)
SELECT family, locale, count(*) AS holiday_rows, sum(units) AS holiday_sales, sum(expectation) AS expected_sales,
       CASE WHEN expected_sales > 0 THEN holiday_sales / expected_sales END AS ratio
FROM (SELECT *, unnest(['National', 'Regional', 'Local']) AS locale, unnest(flags) AS flag FROM compared)
WHERE flag AND expectation IS NOT NULL
GROUP BY family, locale
