WITH levels AS (
    SELECT DISTINCT 1 AS source, cluster AS number, NULL::VARCHAR AS word FROM mart WHERE cluster > (SELECT min(cluster) FROM mart)
    UNION SELECT 2, day_of_week, NULL FROM mart WHERE day_of_week > (SELECT min(day_of_week) FROM mart)
    UNION SELECT 3, month, NULL FROM mart WHERE month > (SELECT min(month) FROM mart)
    UNION SELECT 4, NULL, family FROM mart WHERE family > (SELECT min(family) FROM mart)
),
indicators AS (
    SELECT *, 5 + row_number() OVER (ORDER BY source, number, word) AS place FROM levels
),
layout AS (
    SELECT (SELECT count(*) + 7 FROM levels) AS size,
           (SELECT coalesce(quantile_disc(oil_price, 0.5), 0) FROM mart WHERE isfinite(oil_price)) AS median
),
vectors AS (
    SELECT id, ln(1 + m.sales) AS label, size,
           list_filter(list_zip(
               [0, 1, 2, 3, 4, 5, c.place, d.place, o.place, f.place, size - 1],
               [onpromotion, CASE WHEN isfinite(oil_price) THEN oil_price ELSE median END, store_transactions,
                is_national_holiday::INT, is_regional_holiday::INT, is_local_holiday::INT, 1, 1, 1, 1,
                CASE WHEN isfinite(oil_price) THEN 0 ELSE 1 END]
           ), lambda cell: cell[1] IS NOT NULL AND cell[2] <> 0) AS cells
    FROM layout, mart m
    LEFT JOIN (FROM indicators WHERE source = 1) c ON c.number = cluster
    LEFT JOIN (FROM indicators WHERE source = 2) d ON d.number = day_of_week
    LEFT JOIN (FROM indicators WHERE source = 3) o ON o.number = month
    LEFT JOIN (FROM indicators WHERE source = 4) f ON f.word = family
    WHERE isfinite(m.sales) AND m.sales > -1
)
SELECT id, label, size::INT AS vector_size,
       list_transform(cells, lambda cell: cell[1]::INT) AS positions,
       list_transform(cells, lambda cell: cell[2]::DOUBLE) AS entries
FROM vectors
