SELECT feed, ((received_at AT TIME ZONE 'UTC')::DATE - day)::INT AS days_late, count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY feed ORDER BY days_late) / sum(count(*)) OVER (PARTITION BY feed) AS share_arrived
FROM delivered_cells JOIN file_headers USING (file_id, feed)
WHERE feed IN ('daily_sales', 'daily_transactions') AND status = 'ok' AND day IS NOT NULL
GROUP BY feed, days_late
