WITH keyed AS (
    SELECT 'sales_id' AS check_name, id::VARCHAR AS key, dense_rank() OVER (ORDER BY s) AS version FROM sales s
    UNION ALL SELECT 'sales_grain', date || '|' || store_nbr || '|' || family, dense_rank() OVER (ORDER BY s) FROM sales s
    UNION ALL SELECT 'transactions', date || '|' || store_nbr, dense_rank() OVER (ORDER BY r) FROM receipts r
    UNION ALL SELECT 'stores', store_nbr::VARCHAR, dense_rank() OVER (ORDER BY s) FROM shops s
    UNION ALL SELECT 'oil', date::VARCHAR, dense_rank() OVER (ORDER BY o) FROM oil o
    UNION ALL SELECT 'holidays', date || '|' || length(locale) || '|' || locale || locale_name, dense_rank() OVER (ORDER BY h) FROM holidays h
),
keys AS (
    SELECT check_name, key, count(*) AS n, count(DISTINCT version) AS versions FROM keyed GROUP BY check_name, key
)
SELECT check_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
       count(key) AS key_count,
       count(key) FILTER (n > 1) AS repeated_keys,
       count(key) FILTER (versions > 1) AS conflicting_keys,
       coalesce(sum(n - versions) FILTER (key IS NOT NULL), 0)::BIGINT AS exact_repeats,
       coalesce(max(n) FILTER (key IS NOT NULL), 0) AS max_rows_per_key
FROM unnest(['sales_id', 'sales_grain', 'transactions', 'stores', 'oil', 'holidays']) checks(check_name)
LEFT JOIN keys USING (check_name)
GROUP BY check_name
