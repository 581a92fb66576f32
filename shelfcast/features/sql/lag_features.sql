SELECT t.store_nbr, t.family, t.date, t.sales,
       d1.sales AS lag_1, d7.sales AS lag_7, d14.sales AS lag_14, d28.sales AS lag_28, d364.sales AS lag_364,
       (t.date - lag(t.date) OVER (PARTITION BY t.store_nbr, t.family ORDER BY t.date))::INT AS days_since_previous
FROM totals t
LEFT JOIN totals d1 ON d1.store_nbr = t.store_nbr AND d1.family = t.family AND d1.date = t.date - 1
LEFT JOIN totals d7 ON d7.store_nbr = t.store_nbr AND d7.family = t.family AND d7.date = t.date - 7
LEFT JOIN totals d14 ON d14.store_nbr = t.store_nbr AND d14.family = t.family AND d14.date = t.date - 14
LEFT JOIN totals d28 ON d28.store_nbr = t.store_nbr AND d28.family = t.family AND d28.date = t.date - 28
LEFT JOIN totals d364 ON d364.store_nbr = t.store_nbr AND d364.family = t.family AND d364.date = t.date - 364
