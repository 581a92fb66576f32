SELECT table_name, date AS date_text, count(*) AS row_count
FROM (
    SELECT 'daily_sales' AS table_name, date FROM daily_sales
    UNION ALL SELECT 'daily_transactions', date FROM daily_transactions
    UNION ALL SELECT 'oil_prices', date FROM oil_prices
    UNION ALL SELECT 'holidays_events', date FROM holidays_events
) JOIN dates ON date = text
WHERE text <> '' AND day IS NULL
GROUP BY table_name, date
