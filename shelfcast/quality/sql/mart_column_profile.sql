WITH counts AS (
    UNPIVOT (SELECT {'nulls': count(*) - count(COLUMNS(*)), 'distinct': count(DISTINCT COLUMNS(*))} AS "\0" FROM mart)
    ON COLUMNS(*) INTO NAME column_name VALUE counted
),
numbers AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (date, family, store_type, holiday_type))::DOUBLE FROM mart)
    ON COLUMNS(*) INTO NAME column_name VALUE number
)
SELECT column_name, (SELECT count(*) FROM mart) AS row_count, counted.nulls AS null_count, counted."distinct" AS distinct_count,
       min_value, max_value, mean_value
FROM counts LEFT JOIN (
    SELECT column_name, min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
    FROM numbers WHERE isfinite(number) GROUP BY column_name
) USING (column_name)
