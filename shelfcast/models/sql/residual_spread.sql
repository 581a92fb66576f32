WITH scored AS (
    SELECT avg(ln(1 + s.sales)) OVER (PARTITION BY store_nbr, family) AS p, exp(p) - 1 AS fitted, s.sales - fitted AS residual
    FROM sales s WHERE isfinite(s.sales) AND s.sales > -1
)
SELECT floor(2 * p)::INT AS band, count(*) AS n, avg(fitted) AS mean_fitted, avg(residual) AS mean_residual,
       sqrt(avg(residual ** 2)) AS rmse,
       quantile_cont(residual, 0.05) AS p05, quantile_cont(residual, 0.5) AS p50, quantile_cont(residual, 0.95) AS p95
FROM scored GROUP BY band
