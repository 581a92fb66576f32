WITH used AS (
    SELECT family, date, s.sales AS units, avg(s.sales) OVER (PARTITION BY family) AS family_mean
    FROM sales s WHERE family IS NOT NULL AND date IS NOT NULL AND isfinite(s.sales)
)
SELECT family, period, period_value, count(*) AS row_count, avg(units) AS mean_sales,
       CASE WHEN max(family_mean) > 0 THEN avg(units) / max(family_mean) END AS seasonal_index
FROM (
    SELECT *, unnest(['day_of_week', 'month', 'year']) AS period,
           unnest([dayofweek(date) + 1, month(date), year(date)])::INT AS period_value
    FROM used
)
GROUP BY family, period, period_value
