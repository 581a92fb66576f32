WITH features AS (
    SELECT run_id, feature, max(importance) AS highest
    FROM model_feature_importance WHERE feature IS NOT NULL AND isfinite(importance) GROUP BY run_id, feature
),
shares AS (
    SELECT run_id, date_trunc('month', ts AT TIME ZONE 'UTC')::DATE AS month_start,
           coalesce(nullif(regexp_extract(feature, '^(cluster|day_of_week|month|family)_', 1), ''), feature) AS predictor,
           sum(highest) AS share
    FROM features JOIN model_run_history USING (run_id) WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT month_start, predictor, count(*) AS runs, avg(share) AS mean_share, min(share) AS min_share, max(share) AS max_share
FROM shares GROUP BY month_start, predictor
