WITH matches AS (
    SELECT date, store_nbr, sales_rows,
           (SELECT count(*) FROM shops WHERE shops.store_nbr = s.store_nbr) AS store_matches,
           (SELECT count(*) FROM receipts r WHERE r.store_nbr = s.store_nbr AND r.date = s.date) AS transaction_matches,
           (SELECT count(*) FROM oil WHERE oil.date = s.date) AS oil_matches,
           (SELECT count(*) FROM (SELECT DISTINCT date, type FROM holidays WHERE locale = 'National') n WHERE n.date = s.date) AS national_matches
    FROM (SELECT date, store_nbr, count(*) AS sales_rows FROM sales GROUP BY date, store_nbr) s
)
SELECT *, sales_rows * greatest(store_matches, 1) * greatest(transaction_matches, 1)
                     * greatest(oil_matches, 1) * greatest(national_matches, 1) AS mart_rows
FROM matches WHERE mart_rows > sales_rows
