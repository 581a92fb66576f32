-- Oil prices with their gaps filled, and the feature mart.
oil_filled AS (
    SELECT date, raw_price, forward_price, backward_price, coalesce(forward_price, backward_price) AS oil_price
    FROM (
        SELECT date, dcoilwtico AS raw_price,
               last_value(dcoilwtico IGNORE NULLS) OVER (in_order ROWS UNBOUNDED PRECEDING) AS forward_price,
               first_value(dcoilwtico IGNORE NULLS) OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS backward_price
        FROM oil
        WINDOW in_order AS (ORDER BY date NULLS FIRST, dcoilwtico NULLS LAST)
    )
),
mart AS (
    SELECT s.id, s.date, s.store_nbr, s.family, s.onpromotion, s.sales,
           shop.type AS store_type, shop.cluster,
           coalesce(r.transactions, 0) AS store_transactions,
           o.oil_price,
           (dayofweek(s.date) + 1)::INT AS day_of_week, month(s.date)::INT AS month, year(s.date)::INT AS year,
           n.date IS NOT NULL AS is_national_holiday,
           coalesce(n.type, 'None') AS holiday_type,
           EXISTS (FROM holidays h WHERE h.date = s.date AND h.locale = 'Regional' AND h.locale_name = shop.state) AS is_regional_holiday,
           EXISTS (FROM holidays h WHERE h.date = s.date AND h.locale = 'Local' AND h.locale_name = shop.city) AS is_local_holiday
    FROM $mart_source s
    LEFT JOIN shops shop ON shop.store_nbr = s.store_nbr
    LEFT JOIN receipts r ON r.date = s.date AND r.store_nbr = s.store_nbr
    LEFT JOIN oil_filled o ON o.date = s.date
    LEFT JOIN (SELECT DISTINCT date, type FROM holidays WHERE locale = 'National') n ON n.date = s.date
)
