SELECT store_nbr, family, date, t.sales,
       (count(*) OVER week)::INT AS days_7,
       avg(t.sales) OVER week AS mean_7,
       (count(*) OVER four_weeks)::INT AS days_28,
       avg(t.sales) OVER four_weeks AS mean_28,
       max(t.sales) OVER four_weeks AS max_28,
       stddev_samp(t.sales) OVER four_weeks AS std_28,
       (count(*) FILTER (promoted) OVER four_weeks)::INT AS promo_days_28
FROM totals t
WINDOW week AS (PARTITION BY store_nbr, family ORDER BY date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
       four_weeks AS (PARTITION BY store_nbr, family ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
