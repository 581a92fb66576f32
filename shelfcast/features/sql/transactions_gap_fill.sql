WITH reports AS (
    SELECT store_nbr, date, max(transactions) AS reported
    FROM receipts WHERE store_nbr IS NOT NULL AND date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT store_nbr, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM reports GROUP BY store_nbr
),
sourced AS (
    SELECT store_nbr, date, reported,
           coalesce(
               max(date) FILTER (reported IS NOT NULL) OVER (PARTITION BY store_nbr ORDER BY date),
               min(date) FILTER (reported IS NOT NULL) OVER (PARTITION BY store_nbr)
           ) AS source_date
    FROM calendar LEFT JOIN reports USING (store_nbr, date)
)
SELECT s.store_nbr, s.date, s.reported, r.reported AS transactions, source_date
FROM sourced s LEFT JOIN reports r ON r.store_nbr = s.store_nbr AND r.date = source_date
