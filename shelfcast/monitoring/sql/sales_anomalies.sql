SELECT store_nbr, family, date, t.sales, promoted,
       exp(avg(y) OVER recent) - 1 AS usual_sales,
       (y - avg(y) OVER recent) / greatest(stddev_pop(y) OVER recent, 0.1) AS score
FROM (SELECT *, ln(1 + greatest(totals.sales, 0)) AS y FROM totals) t
WINDOW recent AS (
    PARTITION BY store_nbr, family ORDER BY date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY count(*) OVER recent >= 14 AND abs(score) > 4
