SELECT store_nbr, count(*) AS sales_rows,
       count(*) FILTER (day IS NULL) AS no_date,
       count(*) FILTER (NOT has_store) AS no_store,
       count(*) FILTER (NOT has_count) AS no_transactions,
       count(*) FILTER (NOT has_oil) AS no_oil,
       count(*) FILTER (onpromotion IS NULL) AS no_promotion
FROM (
    SELECT store_nbr, day, onpromotion,
           EXISTS (FROM shops WHERE shops.store_nbr = s.store_nbr) AS has_store,
           EXISTS (FROM receipts r WHERE r.store_nbr = s.store_nbr AND r.date = d.day AND transactions IS NOT NULL) AS has_count,
           EXISTS (FROM oil WHERE oil.date = d.day) AS has_oil
    FROM daily_sales s LEFT JOIN dates d ON s.date = d.text
)
GROUP BY store_nbr
