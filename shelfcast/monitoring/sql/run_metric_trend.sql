WITH runs AS (
    SELECT *, CASE WHEN json_valid(params_json) THEN params_json END AS params
    FROM model_run_history WHERE ts IS NOT NULL AND model_name IS NOT NULL AND isfinite(rmse)
)
SELECT run_id, ts, model_name,
       CASE WHEN json_type(params, '$.n_estimators') LIKE '%BIGINT' THEN TRY_CAST(params ->> 'n_estimators' AS INT) END AS n_estimators,
       CASE WHEN json_type(params, '$.max_depth') LIKE '%BIGINT' THEN TRY_CAST(params ->> 'max_depth' AS INT) END AS max_depth,
       rmse,
       avg(rmse) OVER (in_order ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS recent_rmse,
       min(rmse) OVER in_order AS best_rmse,
       coalesce(rmse > 1.2 * recent_rmse, false) AS degraded
FROM runs
WINDOW in_order AS (PARTITION BY model_name ORDER BY ts, run_id)
