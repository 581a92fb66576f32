WITH gaps AS (
    SELECT store_nbr, family, date + 1 AS gap_start, lead(date) OVER (PARTITION BY store_nbr, family ORDER BY date) - 1 AS gap_end
    FROM totals WHERE sold
    QUALIFY gap_start <= gap_end
)
SELECT g.store_nbr, g.family, gap_start, gap_end,
       (gap_end - gap_start + 1)::INT AS gap_days,
       count(t.date)::INT AS reported_days,
       (gap_end - gap_start + 1 - count(t.date))::INT AS missing_days
FROM gaps g LEFT JOIN totals t ON t.store_nbr = g.store_nbr AND t.family = g.family AND t.date BETWEEN gap_start AND gap_end
GROUP BY g.store_nbr, g.family, gap_start, gap_end
