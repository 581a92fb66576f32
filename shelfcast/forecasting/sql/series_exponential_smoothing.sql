WITH series AS (
    SELECT store_nbr, family, count(*)::INT AS days, max(date) AS last_date,
           list({'level': t.sales, 'sse': 0::DOUBLE} ORDER BY date) AS steps
    FROM totals t GROUP BY store_nbr, family
),
fits AS (
    SELECT store_nbr, family, days, last_date, alpha,
           list_reduce(steps, lambda so_far, next: {
               'level': so_far.level + alpha * (next.level - so_far.level),
               'sse': so_far.sse + (next.level - so_far.level) ** 2
           }) AS fit
    FROM series, (SELECT tenths / 10 AS alpha FROM range(1, 10) numbers(tenths))
),
good_fits AS (
    FROM fits
    WINDOW own AS (PARTITION BY store_nbr, family)
    QUALIFY fit.sse <= min(fit.sse) OVER own + 0.000000001 * (1 + min(fit.sse) OVER own)
)
SELECT store_nbr, family, alpha, days, last_date, fit.level AS forecast, sqrt(fit.sse / nullif(days - 1, 0)) AS rmse
FROM good_fits QUALIFY alpha = min(alpha) OVER (PARTITION BY store_nbr, family)
