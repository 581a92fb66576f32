SELECT run_id, count(i.run_id) AS importance_rows, count(DISTINCT feature) AS features,
       coalesce(sum(importance) FILTER (isfinite(importance)), 0) AS importance_sum,
       CASE
           WHEN count(h.run_id) = 0 THEN 'orphan'
           WHEN importance_rows = 0 THEN 'no_importances'
           WHEN importance_rows > features THEN 'repeated'
           WHEN abs(importance_sum - 1) > 0.000001 THEN 'bad_sum'
           ELSE 'ok'
       END AS status
FROM model_run_history h FULL JOIN model_feature_importance i USING (run_id)
WHERE run_id IS NOT NULL
GROUP BY run_id
