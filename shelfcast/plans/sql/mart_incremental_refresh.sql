-- The mart is built from merged_sales here.
SELECT m.*, EXISTS (
    FROM (SELECT date FROM winning_changes UNION SELECT date FROM sales SEMI JOIN winning_changes USING (id)) affected
    WHERE affected.date IS NOT DISTINCT FROM m.date
) AS refreshed
FROM mart m
