SELECT run_id, feature, max(importance) AS importance,
       (row_number() OVER (PARTITION BY run_id ORDER BY max(importance) DESC, feature))::INT AS rank
FROM model_feature_importance i
WHERE run_id IS NOT NULL AND feature IS NOT NULL AND isfinite(i.importance)
GROUP BY run_id, feature
QUALIFY rank <= 30
