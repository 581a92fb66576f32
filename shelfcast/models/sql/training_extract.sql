SELECT m.sales, onpromotion, cluster, oil_price, day_of_week, month, store_transactions,
       is_national_holiday, is_regional_holiday, is_local_holiday, family,
       CASE WHEN isfinite(m.sales) AND m.sales > -1 THEN ln(1 + m.sales) END AS log_sales
FROM mart m
