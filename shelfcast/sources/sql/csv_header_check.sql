SELECT file_id, feed, status, header_fields,
       (SELECT count(*) FROM delivered_lines l WHERE l.file_id = h.file_id) AS data_lines
FROM file_headers h
