WITH written AS (
    SELECT file_id, text,
           CASE
               WHEN text IS NULL THEN 'empty'
               WHEN whole IS NOT NULL THEN 'integer'
               WHEN lower(text) IN ('true', 'false') THEN 'boolean'
               WHEN regexp_full_match(text, '[0-9]+\.[0-9]+') THEN 'decimal'
               ELSE 'other'
           END AS form
    FROM delivered_cells JOIN file_headers USING (file_id)
    WHERE name = 'onpromotion' AND status = 'ok'
)
SELECT file_id, count(*) AS data_lines,
       count(*) FILTER (form = 'empty') AS empty_values,
       count(*) FILTER (form = 'integer') AS integer_values,
       count(*) FILTER (form = 'boolean') AS boolean_values,
       count(*) FILTER (form = 'decimal') AS decimal_values,
       count(*) FILTER (form = 'other') AS other_values,
       count(*) FILTER (lower(text) = 'true' OR (form = 'decimal' AND TRY_CAST(text AS DOUBLE) > 0)) AS lost_promotions,
       boolean_values + decimal_values > integer_values AS drifted
FROM written GROUP BY file_id
