WITH measures AS (
    SELECT date, store_nbr, family, count(*) AS source_rows,
           sum(s.sales) FILTER (isfinite(s.sales)) AS sales, sum(onpromotion)::BIGINT AS onpromotion
    FROM (SELECT DISTINCT * FROM sales) s GROUP BY date, store_nbr, family
),
context AS (
    SELECT date, store_nbr, family, max(store_type) AS store_type, max(cluster) AS cluster,
           max(store_transactions) AS store_transactions, max(oil_price) AS oil_price,
           bool_or(is_national_holiday) AS is_national_holiday, bool_or(is_regional_holiday) AS is_regional_holiday,
           bool_or(is_local_holiday) AS is_local_holiday
    FROM mart GROUP BY date, store_nbr, family
)
SELECT * FROM measures JOIN context USING (date, store_nbr, family)
