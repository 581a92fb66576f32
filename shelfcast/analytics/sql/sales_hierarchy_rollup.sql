WITH placed AS (
    SELECT date_trunc('month', date)::DATE AS month_start, coalesce(state, 'Unknown') AS state,
           coalesce(city, 'Unknown') AS city, store_nbr, s.sales AS units
    FROM sales s LEFT JOIN (
        FROM shops QUALIFY row_number() OVER (PARTITION BY store_nbr ORDER BY state NULLS LAST, city NULLS LAST) = 1
    ) USING (store_nbr)
    WHERE store_nbr IS NOT NULL AND date IS NOT NULL AND isfinite(s.sales)
),
nodes AS (
    SELECT month_start,
           CASE grouping(state, city, store_nbr) WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'chain' END AS level,
           state, city, store_nbr, count(*) AS row_count, sum(units) AS sales
    FROM placed GROUP BY month_start, ROLLUP (state, city, store_nbr)
)
SELECT now.*, before.sales AS sales_year_before
FROM nodes now LEFT JOIN nodes before
  ON before.month_start + INTERVAL 12 MONTH = now.month_start AND before.state IS NOT DISTINCT FROM now.state
 AND before.city IS NOT DISTINCT FROM now.city AND before.store_nbr IS NOT DISTINCT FROM now.store_nbr
