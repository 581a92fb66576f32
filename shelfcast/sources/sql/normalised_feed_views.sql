-- The five feeds after normalisation, and the daily totals of each series.
date_texts AS (
    SELECT date AS text FROM daily_sales
    UNION SELECT date FROM daily_transactions
    UNION SELECT date FROM oil_prices
    UNION SELECT date FROM holidays_events
),
dates AS (
    SELECT text, try(make_date(part.y::INT, coalesce(nullif(part.m, ''), '1')::INT, coalesce(nullif(part.d, ''), '1')::INT)) AS day
    FROM (
        SELECT text,
               regexp_extract(text, '^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?\s*$', ['y', 'm', 'd']) AS part
        FROM date_texts
    )
),
sales AS (
    SELECT id, day AS date, store_nbr, nullif(family, '') AS family, sales, coalesce(onpromotion, 0) AS onpromotion
    FROM daily_sales LEFT JOIN dates ON date = text
),
receipts AS (
    SELECT day AS date, store_nbr, transactions FROM daily_transactions LEFT JOIN dates ON date = text
),
shops AS (
    SELECT store_nbr, nullif(city, '') AS city, nullif(state, '') AS state, nullif(type, '') AS type, cluster FROM stores
),
oil AS (
    SELECT day AS date, dcoilwtico FROM oil_prices LEFT JOIN dates ON date = text
),
holidays AS (
    SELECT day AS date, nullif(type, '') AS type, nullif(locale, '') AS locale, nullif(locale_name, '') AS locale_name,
           nullif(description, '') AS description, nullif(transferred, '') AS transferred
    FROM holidays_events LEFT JOIN dates ON date = text
),
totals AS (
    SELECT store_nbr, family, date, sum(s.sales) AS sales, count(*) AS row_count,
           max(onpromotion) > 0 AS promoted, max(s.sales) > 0 AS sold
    FROM sales s
    WHERE store_nbr IS NOT NULL AND family IS NOT NULL AND date IS NOT NULL AND isfinite(s.sales)
    GROUP BY store_nbr, family, date
)
