WITH sold AS (
    SELECT date, store_nbr, count(*) AS n, sum(s.sales) FILTER (isfinite(s.sales)) AS units FROM sales s GROUP BY date, store_nbr
),
counted AS (
    SELECT date, store_nbr, max(transactions) AS highest, count(DISTINCT transactions) AS versions
    FROM receipts WHERE transactions IS NOT NULL GROUP BY date, store_nbr
)
SELECT date, store_nbr, coalesce(n, 0) AS sales_rows, coalesce(units, 0) AS sales, highest AS transactions,
       CASE WHEN n IS NULL THEN 'no_sales' WHEN highest IS NULL THEN 'no_transactions' WHEN versions > 1 THEN 'conflict' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' AND highest > 0 THEN coalesce(units, 0) / highest END AS units_per_transaction
FROM sold FULL JOIN counted USING (date, store_nbr)
WHERE date IS NOT NULL AND store_nbr IS NOT NULL
