WITH scored AS (
    SELECT s.sales AS actual, ln(1 + s.sales) AS y, avg(y) OVER (PARTITION BY store_nbr, family) AS p
    FROM sales s WHERE isfinite(s.sales) AND s.sales > -1
)
SELECT count(*) AS n,
       sqrt(avg((actual - (exp(p) - 1)) ** 2)) AS rmse,
       sqrt(avg((y - p) ** 2)) AS rmse_log,
       CASE WHEN min(y) < max(y) THEN 1 - avg((y - p) ** 2) / var_pop(y) END AS r2
FROM scored HAVING count(*) > 0
