SELECT id, cluster, day_of_week, month, family,
       list_filter([
           CASE WHEN cluster > min(cluster) OVER () THEN 'cluster_' || cluster END,
           CASE WHEN day_of_week > min(day_of_week) OVER () THEN 'day_of_week_' || day_of_week END,
           CASE WHEN month > min(month) OVER () THEN 'month_' || month END,
           CASE WHEN family > min(family) OVER () THEN 'family_' || family END
       ], lambda name: name IS NOT NULL) AS active,
       (
           SELECT greatest(count(DISTINCT cluster) - 1, 0) + greatest(count(DISTINCT day_of_week) - 1, 0)
                + greatest(count(DISTINCT month) - 1, 0) + greatest(count(DISTINCT family) - 1, 0)
           FROM mart
       )::INT AS n_indicators
FROM mart
