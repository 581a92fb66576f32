-- Delivered files taken apart into lines and fields, and the staged sales with their changes merged in.
feed_layouts(feed, names, kinds) AS (
    VALUES
        ('daily_sales', ['id', 'date', 'store_nbr', 'family', 'sales', 'onpromotion'],
         ['bigint', 'date', 'bigint', 'text', 'double', 'int']),
        ('daily_transactions', ['date', 'store_nbr', 'transactions'], ['date', 'bigint', 'int']),
        ('stores', ['store_nbr', 'city', 'state', 'type', 'cluster'], ['bigint', 'text', 'text', 'text', 'int']),
        ('oil_prices', ['date', 'dcoilwtico'], ['date', 'double']),
        ('holidays_events', ['date', 'type', 'locale', 'locale_name', 'description', 'transferred'],
         ['date', 'text', 'text', 'text', 'text', 'text'])
),
filled_lines AS (
    SELECT file_id, feed, line_no, line,
           line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
           ) AS fields
    FROM (
        SELECT file_id, feed, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM (SELECT file_id, feed, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines FROM csv_files)
    )
    WHERE trim(line, ' ') <> ''
),
file_headers AS (
    SELECT f.file_id, f.feed, f.received_at,
           CASE
               WHEN names IS NULL THEN 'unknown_feed'
               WHEN header IS NULL THEN 'empty'
               WHEN header = names THEN 'ok'
               WHEN list_sort(header) = list_sort(names) THEN 'reordered'
               ELSE 'mismatch'
           END AS status,
           coalesce(len(header), 0)::INT AS header_fields
    FROM csv_files f
    LEFT JOIN feed_layouts USING (feed)
    LEFT JOIN (SELECT file_id, list_transform(fields, lambda name: lower(name)) AS header FROM filled_lines WHERE is_header) USING (file_id)
),
delivered_lines AS (
    SELECT file_id, l.feed, received_at, status, line_no, line, fields
    FROM filled_lines l JOIN file_headers USING (file_id)
    WHERE NOT is_header
),
delivered_cells AS (
    SELECT file_id, feed, line_no, place, name, kind, text,
           CASE
               WHEN NOT regexp_full_match(text, '[+-]?[0-9]+') THEN NULL
               WHEN kind = 'bigint' THEN TRY_CAST(text AS BIGINT)
               WHEN kind = 'int' THEN TRY_CAST(text AS INT)
           END AS whole,
           CASE
               WHEN kind = 'double' AND regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               THEN TRY_CAST(text AS DOUBLE)
           END AS fraction,
           try(make_date(part.y::INT, coalesce(nullif(part.m, ''), '1')::INT, coalesce(nullif(part.d, ''), '1')::INT)) AS day
    FROM (
        SELECT *, nullif(fields[place], '') AS text,
               regexp_extract(CASE WHEN kind = 'date' THEN fields[place] END,
                              '^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?\s*$', ['y', 'm', 'd']) AS part
        FROM (
            SELECT file_id, feed, line_no, fields, generate_subscripts(names, 1) AS place, unnest(names) AS name, unnest(kinds) AS kind
            FROM delivered_lines JOIN feed_layouts USING (feed)
        )
    )
),
delivered_sales AS (
    SELECT file_id, received_at, status, line_no,
           max(whole) FILTER (name = 'id') AS id,
           max(text) FILTER (name = 'date') AS date_text,
           max(day) FILTER (name = 'date') AS date,
           max(whole) FILTER (name = 'store_nbr') AS store_nbr,
           max(text) FILTER (name = 'family') AS family,
           max(fraction) FILTER (name = 'sales') AS sales,
           (max(whole) FILTER (name = 'onpromotion'))::INT AS onpromotion
    FROM delivered_cells JOIN file_headers USING (file_id, feed)
    WHERE feed = 'daily_sales'
    GROUP BY file_id, received_at, status, line_no
),
winning_changes AS (
    SELECT id, date, store_nbr, family, d.sales, coalesce(onpromotion, 0) AS onpromotion, file_id
    FROM delivered_sales d
    WHERE status = 'ok' AND id IS NOT NULL AND date IS NOT NULL AND d.sales IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
),
merged_sales AS (
    SELECT * FROM winning_changes
    UNION ALL
    SELECT s.*, NULL FROM sales s ANTI JOIN winning_changes USING (id)
)
