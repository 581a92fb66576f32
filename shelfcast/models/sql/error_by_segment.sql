WITH scored AS (
    SELECT *, ln(1 + m.sales) AS y, avg(y) OVER (PARTITION BY store_nbr, family) AS p, m.sales - (exp(p) - 1) AS residual
    FROM mart m WHERE isfinite(m.sales) AND m.sales > -1
)
SELECT dimension, coalesce(value, '(null)') AS segment, count(*) AS n, avg(residual) AS bias, avg(abs(residual)) AS mae,
       sqrt(avg(residual ** 2)) AS rmse, sqrt(avg((y - p) ** 2)) AS rmse_log
FROM (
    SELECT y, p, residual,
           unnest(['family', 'store_type', 'cluster', 'day_of_week', 'holiday_type']) AS dimension,
           unnest([family, store_type, cluster::VARCHAR, day_of_week::VARCHAR, holiday_type]) AS value
    FROM scored
)
GROUP BY dimension, segment
