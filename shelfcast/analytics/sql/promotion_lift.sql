WITH compared AS (
    SELECT store_nbr, family, s.sales AS units, onpromotion > 0 AS promoted,
           avg(s.sales) FILTER (onpromotion <= 0) OVER series AS plain_mean
    FROM sales s
    WHERE store_nbr IS NOT NULL AND family IS NOT NULL AND isfinite(s.sales)
    WINDOW series AS (PARTITION BY store_nbr, family)
    QUALIFY plain_mean IS NOT NULL AND max(onpromotion) OVER series > 0
)
SELECT family, count(DISTINCT store_nbr) AS stores,
       count(*) FILTER (promoted) AS promoted_rows, count(*) FILTER (NOT promoted) AS plain_rows,
       sum(units) FILTER (promoted) AS promoted_sales, sum(plain_mean) FILTER (promoted) AS expected_sales,
       CASE WHEN expected_sales > 0 THEN promoted_sales / expected_sales END AS lift
FROM compared GROUP BY family
