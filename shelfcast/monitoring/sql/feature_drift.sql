WITH counts AS (
    SELECT month_start, feature, value, count(*) AS n, sum(count(*)) OVER (PARTITION BY month_start, feature) AS total
    FROM (
        SELECT date_trunc('month', date)::DATE AS month_start,
               unnest(['family', 'cluster', 'onpromotion', 'is_national_holiday', 'store_transactions', 'oil_price']) AS feature,
               unnest([family, cluster::VARCHAR, onpromotion::VARCHAR, is_national_holiday::VARCHAR,
                       floor(store_transactions / 500)::VARCHAR,
                       CASE WHEN isfinite(oil_price) THEN (floor(oil_price / 5) + 0)::VARCHAR END]) AS value
        FROM mart WHERE date IS NOT NULL
    )
    GROUP BY month_start, feature, value
)
-- Half the summed differences of two distributions is 1 minus their overlap.
SELECT now.month_start, now.feature, max(now.total)::BIGINT AS row_count, max(before.total)::BIGINT AS previous_row_count,
       1 - coalesce(sum(least(now.n / now.total, before.n / before.total)) FILTER (now.value IS NOT DISTINCT FROM before.value), 0) AS distance
FROM counts now JOIN counts before ON before.feature = now.feature AND before.month_start + INTERVAL 1 MONTH = now.month_start
GROUP BY now.month_start, now.feature
