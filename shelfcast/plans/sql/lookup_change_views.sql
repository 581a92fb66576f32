-- The four lookups after the changes in the view $lookup_source, of which the latest per key wins.
tabled_lookup_changes AS (
    SELECT feed, action, received_at, change_id AS file_id, 0 AS line_no,
           try(make_date(part.y::INT, coalesce(nullif(part.m, ''), '1')::INT, coalesce(nullif(part.d, ''), '1')::INT)) AS date,
           store_nbr, transactions, dcoilwtico, nullif(city, '') AS city, nullif(state, '') AS state,
           nullif(type, '') AS type, cluster, nullif(locale, '') AS locale, nullif(locale_name, '') AS locale_name
    FROM (
        SELECT *, regexp_extract(date, '^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?\s*$', ['y', 'm', 'd']) AS part
        FROM lookup_changes
    )
),
line_faults AS (
    SELECT file_id, line_no,
           any_value(status) <> 'ok' OR any_value(len(fields)) <> count(*)
               OR bool_or(text IS NOT NULL AND kind <> 'text' AND whole IS NULL AND fraction IS NULL AND day IS NULL) AS rejected
    FROM delivered_cells JOIN delivered_lines USING (file_id, line_no)
    GROUP BY file_id, line_no
),
landed_changes AS (
    SELECT feed, 'upsert' AS action, received_at, file_id, line_no,
           max(day) FILTER (name = 'date') AS date,
           max(whole) FILTER (name = 'store_nbr') AS store_nbr,
           (max(whole) FILTER (name = 'transactions'))::INT AS transactions,
           max(fraction) FILTER (name = 'dcoilwtico') AS dcoilwtico,
           max(text) FILTER (name = 'city') AS city,
           max(text) FILTER (name = 'state') AS state,
           max(text) FILTER (name = 'type') AS type,
           (max(whole) FILTER (name = 'cluster'))::INT AS cluster,
           max(text) FILTER (name = 'locale') AS locale,
           max(text) FILTER (name = 'locale_name') AS locale_name
    FROM delivered_cells JOIN file_headers USING (file_id, feed) JOIN line_faults USING (file_id, line_no)
    WHERE NOT rejected
    GROUP BY feed, received_at, file_id, line_no
),
landed_sales_winners AS (
    SELECT id, date, store_nbr, family, d.sales, coalesce(onpromotion, 0) AS onpromotion, file_id
    FROM delivered_sales d JOIN line_faults USING (file_id, line_no)
    WHERE NOT rejected AND id IS NOT NULL AND date IS NOT NULL AND d.sales IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
),
landed_sales AS (
    SELECT * FROM landed_sales_winners
    UNION ALL
    SELECT s.*, NULL FROM sales s ANTI JOIN landed_sales_winners USING (id)
),
lookup_winners AS (
    SELECT *
    FROM (
        SELECT *, CASE feed
                      WHEN 'daily_transactions' THEN [date::TEXT, store_nbr::TEXT]
                      WHEN 'stores' THEN [store_nbr::TEXT]
                      WHEN 'oil_prices' THEN [date::TEXT]
                      WHEN 'holidays_events' THEN [date::TEXT, type, locale, locale_name]
                  END AS key_parts
        FROM $lookup_source
    )
    WHERE action IN ('upsert', 'delete') AND list_count(key_parts) = len(key_parts)
    QUALIFY row_number() OVER (PARTITION BY feed, key_parts ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
),
changed_receipts AS (
    SELECT * FROM receipts ANTI JOIN (FROM lookup_winners WHERE feed = 'daily_transactions') USING (date, store_nbr)
    UNION ALL
    SELECT date, store_nbr, transactions FROM lookup_winners WHERE feed = 'daily_transactions' AND action = 'upsert'
),
changed_shops AS (
    SELECT * FROM shops ANTI JOIN (FROM lookup_winners WHERE feed = 'stores') USING (store_nbr)
    UNION ALL
    SELECT store_nbr, city, state, type, cluster FROM lookup_winners WHERE feed = 'stores' AND action = 'upsert'
),
changed_oil AS (
    SELECT * FROM oil ANTI JOIN (FROM lookup_winners WHERE feed = 'oil_prices') USING (date)
    UNION ALL
    SELECT date, dcoilwtico FROM lookup_winners WHERE feed = 'oil_prices' AND action = 'upsert'
),
changed_holidays AS (
    SELECT date, type, locale, locale_name
    FROM holidays ANTI JOIN (FROM lookup_winners WHERE feed = 'holidays_events') USING (date, type, locale, locale_name)
    UNION ALL
    SELECT date, type, locale, locale_name FROM lookup_winners WHERE feed = 'holidays_events' AND action = 'upsert'
),
changed_mart AS (
    WITH receipts AS (FROM changed_receipts), shops AS (FROM changed_shops), oil AS (FROM changed_oil),
         holidays AS (FROM changed_holidays),
    $mart_views
    SELECT * FROM mart
)
