WITH folds AS (
    SELECT fold::INT AS fold, (SELECT max(date) FROM totals) - 14 * fold::INT AS origin FROM range(1, 5) numbers(fold)
),
errors AS (
    SELECT fold, t.family, origin, t.sales - avg(past.sales) AS error
    FROM folds
    JOIN totals t ON t.date > origin AND t.date <= origin + 14
    JOIN totals past ON past.store_nbr = t.store_nbr AND past.family = t.family AND dayofweek(past.date) = dayofweek(t.date)
                    AND past.date > origin - 28 AND past.date <= origin
    GROUP BY fold, origin, t.store_nbr, t.family, t.date, t.sales
)
SELECT fold, family, origin, count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse
FROM errors GROUP BY fold, family, origin
