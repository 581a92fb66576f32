WITH faults AS (
    SELECT file_id, line_no,
           arg_min(name, place) FILTER (kind IN ('bigint', 'int', 'double') AND whole IS NULL AND fraction IS NULL) AS bad_number,
           arg_min(name, place) FILTER (kind = 'date' AND day IS NULL) AS bad_date
    FROM delivered_cells WHERE text IS NOT NULL GROUP BY file_id, line_no
)
SELECT file_id, line_no, feed, line,
       CASE
           WHEN status <> 'ok' THEN 'bad_header'
           WHEN len(fields) <> len(names) THEN 'field_count'
           WHEN bad_number IS NOT NULL THEN 'bad_number'
           WHEN bad_date IS NOT NULL THEN 'bad_date'
       END AS reason,
       CASE reason WHEN 'bad_number' THEN bad_number WHEN 'bad_date' THEN bad_date END AS bad_column
FROM delivered_lines JOIN feed_layouts USING (feed) LEFT JOIN faults USING (file_id, line_no)
WHERE reason IS NOT NULL
